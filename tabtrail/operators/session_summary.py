"""Per-session summaries that need more than running totals: value frequencies, switches and exact medians.

Each session is first grouped into blocks of at most ``BLOCK_EVENTS`` consecutive events. Nearly every
session fits in one block and is summarized directly with array functions after a single shuffle. For longer
sessions, value counts are computed across blocks and then merged, with map-side aggregation at each step,
so a large session is never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, floor, log2

from tabtrail.operators.sessions import SESSION_KEY
from tabtrail.operators.skew import join_lookup, get_skew_split_rows
from tabtrail.sources.scratch import materialize

BLOCK_EVENTS = 1_024

Measures = Mapping[str, tuple[str, str]]

_FREQUENCY_COLUMNS = ("domain", "category")
_GAP_BINS_PER_DOUBLING = 16


def summarize_sessions(events: DataFrame, measures: Measures) -> DataFrame:
    """Aggregate categorized, sessionized events into one row per session.

    ``measures`` maps each output name to an aggregate function (``sum``, ``min`` or ``max``) and a SQL expression.
    The output always includes ``event_count``, ``category_switches``, ``median_gap`` and these statistics over
    non-null values, where X is ``domain`` or ``category``: ``X_values`` (distinct count), ``X_top`` (highest
    frequency), ``X_mode`` (smallest value with that frequency) and ``X_bits`` (sum of n log2 n over the frequencies).
    """
    merge_funcs = {"event_count": "sum", "category_switches": "sum"} | {
        name: agg_func for name, (agg_func, _) in measures.items()
    }
    block_size = min(BLOCK_EVENTS, get_skew_split_rows(events.sparkSession))
    blocks = _aggregate_blocks(events, measures, block_size)
    partial_state = F.expr(
        f"if(block = 0 AND event_count < {block_size}, NULL, (block, domain_list, gap_list, categories))"
    )
    summaries = _summarize_single_block_sessions(
        blocks.withColumn("unfinished", partial_state), [*merge_funcs, "unfinished"]
    )
    observation = Observation()
    materialized = materialize(
        summaries.observe(observation, count("unfinished").alias("long_blocks"))
    )
    if not observation.get["long_blocks"]:
        return materialized.drop("unfinished")
    long_session_blocks = materialized.filter("unfinished.block IS NOT NULL").select(
        *SESSION_KEY, *merge_funcs, "unfinished.*"
    )
    return (
        materialized.filter("unfinished.block IS NULL")
        .drop("unfinished")
        .unionByName(_merge_blocks(long_session_blocks, merge_funcs))
    )


def _aggregate_blocks(events: DataFrame, measures: Measures, size: int) -> DataFrame:
    switch_count = (
        "size(filter(categories, (category, i) -> category <> get(categories, i - 1)))"
    )
    return (
        events.groupBy(*SESSION_KEY, F.expr(f"session_event_index div {size} AS block"))
        .agg(
            count("*").alias("event_count"),
            *(
                F.expr(f"{agg_func}({expr}) AS {name}")
                for name, (agg_func, expr) in measures.items()
            ),
            F.expr("sort_array(collect_list(domain)) AS domain_list"),
            F.expr(
                "sort_array(collect_list(if(session_event_index > 0, gap_seconds, NULL))) AS gap_list"
            ),
            F.expr(
                "sort_array(collect_list((session_event_index, category))).category AS categories"
            ),
        )
        .selectExpr("*", f"bigint({switch_count}) AS category_switches")
    )


def _summarize_single_block_sessions(
    sessions: DataFrame, kept: Iterable[str]
) -> DataFrame:
    """Compute the median gap and frequency statistics, using run lengths in each sorted list as value counts."""
    run_ends = [
        f"array_compact(transform({column}_list, (value, i) -> if(value = get({column}_list, i + 1), NULL, i))) AS {column}_ends"
        for column in _FREQUENCY_COLUMNS
    ]
    run_lengths = [
        f"transform({column}_ends, (last, i) -> bigint(last) - coalesce(get({column}_ends, i - 1), -1)) AS {column}_runs"
        for column in _FREQUENCY_COLUMNS
    ]
    frequency_exprs = [
        expr
        for column in _FREQUENCY_COLUMNS
        for expr in (
            f"bigint(size({column}_runs)) AS {column}_values",
            f"array_max({column}_runs) AS {column}_top",
            f"get({column}_list, get({column}_ends, int(array_position({column}_runs, array_max({column}_runs))) - 1)) AS {column}_mode",
            f"aggregate({column}_runs, 0D, (bits, n) -> bits + n * log2(n)) AS {column}_bits",
        )
    ]
    median_expr = "(get(gap_list, int((size(gap_list) - 1) / 2)) + get(gap_list, int(size(gap_list) / 2))) / 2"
    return (
        sessions.selectExpr(
            "*", "sort_array(array_compact(categories)) AS category_list"
        )
        .selectExpr("*", *run_ends)
        .selectExpr("*", *run_lengths)
        # The generator blocks predicate pushdown. Without it, a downstream filter on a summary column would inline
        # the expressions above into each other's lambdas and re-evaluate them for every element.
        .selectExpr(
            *SESSION_KEY,
            *kept,
            f"inline(array(({', '.join(frequency_exprs)}, {median_expr} AS median_gap)))",
        )
    )


def _with_boundary_switches(blocks: DataFrame) -> DataFrame:
    """Increment ``category_switches`` when a block's first category differs from the previous block's last."""
    previous_categories = blocks.selectExpr(
        *SESSION_KEY, "block + 1 AS block", "element_at(categories, -1) AS entered_from"
    )
    switch_count = F.expr("category_switches + if(categories[0] <> entered_from, 1, 0)")
    return blocks.join(previous_categories, [*SESSION_KEY, "block"], "left").withColumn(
        "category_switches", switch_count
    )


def _find_median_gap_bounds(blocks: DataFrame) -> DataFrame:
    """Find a narrow range, ``low_gap`` to ``high_gap``, that contains each session's one or two middle gaps.

    Uses a log-scale histogram of the gaps with a few hundred bins, each about 4% wide.
    """
    histogram = (
        blocks.select(*SESSION_KEY, explode("gap_list").alias("gap"))
        .groupBy(*SESSION_KEY, floor(log2("gap") * _GAP_BINS_PER_DOUBLING))
        .agg(
            count("*").alias("n"), F.min("gap").alias("low"), F.max("gap").alias("high")
        )
    )
    session_window = Window.partitionBy(*SESSION_KEY)
    return (
        histogram.withColumns(
            {
                "reached": F.sum("n").over(session_window.orderBy("low")),
                "total": F.sum("n").over(session_window),
            }
        )
        .filter("2 * (reached - n) <= total AND total <= 2 * reached")
        .groupBy(*SESSION_KEY)
        .agg(F.min("low").alias("low_gap"), F.max("high").alias("high_gap"))
    )


def _count_values_across_blocks(
    blocks: DataFrame, merge_funcs: Mapping[str, str]
) -> DataFrame:
    """Count values across each session's blocks, emitting one extra row per block to carry its measures.

    Gaps are clamped to the median bounds, which does not change the median. Joining those bounds may put a
    session's blocks in one partition, so they are repartitioned before being exploded.
    """
    items_expr = """concat(
        array(('measures' AS kind, string(NULL) AS value, double(NULL) AS gap)),
        transform(gap_list, x -> ('gap' AS kind, string(NULL) AS value, least(greatest(x, low_gap), high_gap) AS gap)),
        transform(domain_list, x -> ('domain' AS kind, x AS value, double(NULL) AS gap)),
        transform(array_compact(categories), x -> ('category' AS kind, x AS value, double(NULL) AS gap)))"""
    return (
        join_lookup(
            _with_boundary_switches(blocks),
            _find_median_gap_bounds(blocks),
            SESSION_KEY,
            "left",
        )
        .repartition(*SESSION_KEY, "block")
        .selectExpr(*SESSION_KEY, *merge_funcs, f"inline({items_expr})")
        .groupBy(*SESSION_KEY, "kind", "value", "gap")
        .agg(
            count("*").alias("n"),
            *(
                F.expr(f"{agg_func}(if(kind = 'measures', {name}, NULL)) AS {name}")
                for name, agg_func in merge_funcs.items()
            ),
        )
    )


def _merge_blocks(blocks: DataFrame, merge_funcs: Mapping[str, str]) -> DataFrame:
    """Merge block-level value counts and measures into one summary row per session."""
    frequency_exprs = [
        f"{aggregate} FILTER (WHERE kind = '{column}') AS {column}_{suffix}"
        for column in _FREQUENCY_COLUMNS
        for suffix, aggregate in (
            ("values", "count(*)"),
            ("top", "max(n)"),
            ("mode", "min_by(value, (-n, value))"),
            ("bits", "sum(n * log2(n))"),
        )
    ]
    # The exact median buffers one entry per distinct gap within the median bounds. Gaps are whole microseconds that
    # sum to at most the session duration D, so at worst about sqrt(D / 11) are distinct: 90,000 for a full day.
    median_expr = "percentile(gap, 0.5, n) AS median_gap"
    measure_exprs = [
        f"{agg_func}({name}) AS {name}" for name, agg_func in merge_funcs.items()
    ]
    return (
        _count_values_across_blocks(blocks, merge_funcs)
        .groupBy(*SESSION_KEY)
        .agg(*map(F.expr, [*measure_exprs, *frequency_exprs, median_expr]))
    )
