"""Page view categorisation by domain, falling back to the nearest parent domain in the lookup table."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    length,
    lit,
    max_by,
    struct,
    substring_index,
)

from tabtrail.functions.urls import normalize_domain
from tabtrail.operators.skew import join_lookup
from tabtrail.operators.validation import require_columns

UNCATEGORIZED = "Uncategorized"

# A lookup table is broadcast only within these limits; a larger one uses a shuffle join.
MAX_BROADCAST_SITES = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_DEPTHS = 8


class Categorizer:
    """Categorises events using a lookup table with one ``category`` per normalised ``domain``.

    The lookup's size is checked once to choose the join strategy. A lookup domain with n labels can only match
    the last n labels of a site, so a small lookup is broadcast-joined once per distinct depth and the events
    are never shuffled, regardless of site skew.
    """

    def __init__(
        self, lookup: DataFrame, max_broadcast_sites: int = MAX_BROADCAST_SITES
    ):
        require_columns(lookup, ["domain", "category"], "the site lookup")
        # Single-label domains are joined at depth 2, so they only match exactly and never as a parent.
        self._entries = lookup.selectExpr(
            "domain", "category", "greatest(size(split(domain, '[.]')), 2) AS depth"
        )
        head = self._entries.limit(max_broadcast_sites + 1).toArrow()
        depths: Iterable[int] = head["depth"].unique().to_pylist()
        is_small = (
            head.num_rows <= max_broadcast_sites and head.nbytes <= MAX_BROADCAST_BYTES
        )
        if is_small:
            self._entries = lookup.sparkSession.createDataFrame(head)
        else:
            depths = self._entries.agg(collect_set("depth")).first()[0]
        self._depths = sorted(depths, reverse=True) or [2]
        self._broadcast = is_small and len(self._depths) <= MAX_BROADCAST_DEPTHS

    def categorize(self, events: DataFrame) -> DataFrame:
        """Add a non-null ``category`` column."""
        return self.match(events).select(*events.columns, "category")

    def match(self, events: DataFrame) -> DataFrame:
        """Add ``category``, the normalised ``site``, and ``match_kind``: "exact", "parent" or null."""
        require_columns(events, ["domain"], "the events")
        events_with_site = events.withColumn("site", normalize_domain("domain"))
        # A stream cannot be joined to its own distinct sites, so it uses per-depth joins for any lookup size.
        use_depth_joins = self._broadcast or events.isStreaming
        matched_df = (
            self._probe(events_with_site)
            if use_depth_joins
            else self._resolve_by_shuffle(events_with_site)
        )
        return matched_df.select(
            *events_with_site.columns,
            coalesce("_entry.category", lit(UNCATEGORIZED)).alias("category"),
            expr(
                "CASE _entry.domain = site WHEN true THEN 'exact' WHEN false THEN 'parent' END AS match_kind"
            ),
        )

    def _probe(self, events_with_site: DataFrame) -> DataFrame:
        for depth in self._depths:
            entries = self._entries.selectExpr(
                f"domain AS _key_{depth}", f"struct(domain, category) AS _entry_{depth}"
            )
            join_condition = _domain_suffix(depth) == col(f"_key_{depth}")
            events_with_site = events_with_site.join(
                broadcast(entries) if self._broadcast else entries,
                join_condition,
                "left",
            )
        return events_with_site.withColumn(
            "_entry", coalesce(*(f"_entry_{depth}" for depth in self._depths))
        )

    def _resolve_by_shuffle(self, events_with_site: DataFrame) -> DataFrame:
        suffixes = array_distinct(array(*map(_domain_suffix, self._depths)))
        candidates = (
            events_with_site.select("site")
            .distinct()
            .withColumn("domain", explode(suffixes))
        )
        longest_matches = (
            join_lookup(candidates, self._entries, ["domain"])
            .groupBy("site")
            .agg(max_by(struct("domain", "category"), length("domain")).alias("_entry"))
        )
        return join_lookup(events_with_site, longest_matches, ["site"], "left")


def _domain_suffix(count: int) -> Column:
    return substring_index("site", ".", -count)


def coverage_metrics() -> list[Column]:
    """Return aggregate expressions for lookup coverage and match kinds over the output of ``Categorizer.match``."""
    mapped_count_sql = f"count_if(category <> '{UNCATEGORIZED}')"
    metric_exprs = (
        "count(*) AS total_events",
        "count_if(match_kind = 'exact') AS exact_matches",
        "count_if(match_kind = 'parent') AS parent_matches",
        f"{mapped_count_sql} AS mapped_events",
        f"count(*) - {mapped_count_sql} AS unmapped_events",
        f"try_divide(100 * {mapped_count_sql}, count(*)) AS coverage_percent",
    )
    return [expr(metric_expr) for metric_expr in metric_exprs]
