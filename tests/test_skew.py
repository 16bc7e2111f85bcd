"""Test that skew splits and lookup joins distribute hot keys without changing results."""

from __future__ import annotations

import random
from contextlib import ExitStack
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    first,
    last,
    size,
    spark_partition_id,
)

from tabtrail.operators import quantiles, skew
from tabtrail.sources.scratch import materialize, session_setting
from tabtrail.sources.tables import create_local_dataframe
from tests.comparison import assert_rows


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return skewed data: one hot key, some null keys, mostly null values, and a third of rows tied on time."""
    rng = random.Random(1)
    keys = (
        ["hot"] * 2_400 + [None] * 300 + [f"cold-{index}" for index in range(100)] * 3
    )
    rows = [
        (
            key,
            rng.choice([50, *rng.choices(range(100), k=2)]),
            row_id,
            rng.choice([row_id] + [None] * 30),
        )
        for row_id, key in enumerate(keys)
    ]
    return materialize(
        create_local_dataframe(
            spark, rows, "key string, time bigint, id bigint, value bigint"
        ).repartition(3)
    )


def test_groups_that_fit_in_one_task_are_not_split(lopsided):
    assert skew.SkewSplits.find(lopsided, ["key"], ["time", "id"]).cuts is None


@pytest.mark.usefixtures("tiny_lanes")
def test_splits_are_bounded_ordered_ranges_and_skip_small_groups(lopsided):
    splits = skew.SkewSplits.find(lopsided, ["key"], ["time", "id"])
    rows = sorted(splits.assign(lopsided).collect(), key=lambda row: (row.time, row.id))
    hot_split_ids = [row[skew.SKEW_SPLIT_COLUMN] for row in rows if row.key == "hot"]
    assert len(rows) == 3_000
    assert hot_split_ids == sorted(hot_split_ids)
    assert set(hot_split_ids) == set(range(splits.most_cuts + 1))
    assert max(len(list(run)) for _, run in groupby(hot_split_ids)) <= 8
    assert {
        row[skew.SKEW_SPLIT_COLUMN] for row in rows if row.key not in ("hot", None)
    } == {0}


@pytest.mark.usefixtures("tiny_lanes")
def test_split_size_grows_when_boundary_count_is_capped(lopsided, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CUTS", 5)
    splits = skew.SkewSplits.find(lopsided, ["key"], ["time", "id"])
    sizes = dict(
        splits.assign(lopsided)
        .where("key = 'hot'")
        .groupBy(skew.SKEW_SPLIT_COLUMN)
        .count()
        .collect()
    )
    assert 2 < splits.cuts.count() <= 5
    assert len({sizes[split_id] for split_id in range(1, splits.most_cuts)}) == 1
    assert splits.assign(lopsided).count() == 3_000


@pytest.mark.usefixtures("tiny_lanes")
def test_neighbours_are_found_across_all_null_splits(lopsided):
    window = Window.partitionBy("key").orderBy("time", "id")
    prev_value = last("value", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    next_value = first("value", True).over(
        window.rowsBetween(1, Window.unboundedFollowing)
    )
    assert_rows(
        skew.with_neighbours(lopsided, ["key"], ["time", "id"], "value"),
        lopsided.select("*", prev_value, next_value),
    )


@pytest.mark.usefixtures("tiny_lanes")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_sums_match_standard_window(lopsided, keys):
    preceding_sum = F.sum("time").over(Window.partitionBy(*keys).orderBy("id")) - col(
        "time"
    )
    expected_df = lopsided.select(
        "*", preceding_sum, F.sum("time").over(Window.partitionBy(*keys))
    )
    assert_rows(skew.with_running_sums(lopsided, keys, ["id"], ["time"]), expected_df)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_matches_standard_join(spark, lopsided, how):
    lookup_df = create_local_dataframe(
        spark,
        [("hot", 1), ("hot", 2), ("cold-3", 3), ("absent", 4)],
        "key string, found int",
    )
    assert_rows(
        skew.join_lookup(lopsided, lookup_df, ["key"], how),
        lopsided.join(lookup_df, "key", how),
    )


def test_lookup_join_splits_many_hot_keys_between_aggregations(spark):
    skew_join_conf = {
        "autoBroadcastJoinThreshold": -1,
        "adaptive.advisoryPartitionSizeInBytes": "1k",
        "adaptive.coalescePartitions.enabled": "false",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "adaptive.skewJoin.skewedPartitionFactor": 0,
    }
    df = spark.range(0, 240_000, 1, 4).selectExpr("id", "id % 1200 AS key")
    with ExitStack() as stack:
        for name, value in skew_join_conf.items():
            stack.enter_context(session_setting(spark, f"spark.sql.{name}", value))
        joined_df = skew.join_lookup(df, df.groupBy("key").count(), ["key"]).withColumn(
            "task", spark_partition_id()
        )
        key_stats = (
            joined_df.groupBy("key")
            .agg(size(collect_set("task")), F.sum("count"), F.max("id"))
            .collect()
        )
    assert len(key_stats) == 1_200
    assert {(task_count, total) for _, task_count, total, _ in key_stats} == {
        (4, 200 * 200)
    }


@pytest.mark.usefixtures("tiny_lanes")
def test_quantiles_are_exact_across_splits(lopsided):
    pandas_df = lopsided.selectExpr("time", "sin(id) AS wave", "value").toPandas()
    summary_df = quantiles.describe(
        lopsided, {"time": "time", "wave": "sin(id)", "value": "value", "none": "NULL"}
    )
    expected = [("none", 0, *[None] * 7)]
    for name in pandas_df:
        values = pandas_df[name].dropna().to_numpy(float)
        stats = [
            values.mean(),
            values.std(ddof=1),
            *np.quantile(values, [0, 0.25, 0.5, 0.75, 1]),
        ]
        expected.append((name, len(values), *map(float, stats)))
    assert_rows(summary_df, expected)
