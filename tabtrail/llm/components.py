"""Connected components by alternating large-star and small-star rounds (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, struct, when

from tabtrail.sources.scratch import materialize


def _summarize_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Return the minimum id among each node and its neighbours, and whether the node is a star centre or leaf."""
    endpoints = array(
        *(
            struct(col(side).alias("node"), col("low").alias("least"))
            for side in ("high", "low")
        )
    )
    nodes = (
        edges.select(inline(endpoints))
        .groupBy("node")
        .agg(F.min("least").alias("least"), count("*").alias("n"))
    )
    return nodes.select(
        "node",
        "least",
        ((col("least") == col("node")) | (col("n") == 1)).alias("settled"),
    )


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum id in its neighbourhood."""
    return edges.join(nodes, col("low") == col("node")).select(
        "high", col("least").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum id among them."""
    min_neighbours = materialize(edges.groupBy("high").agg(F.min("low").alias("least")))
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        edges.join(min_neighbours, "high")
        .select(new_high.alias("high"), col("least").alias("low"))
        .distinct()
    )


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its connected component.

    Each input edge connects a ``high`` id to a smaller ``low`` id. Root nodes are omitted from the result.
    Adjacency lists are never built: minima are aggregated map-side before each shuffle, and join inputs are
    materialized so that Spark can split the skewed partition of a high-degree node.
    """
    edges = materialize(input_edges.select("high", "low").distinct())
    while True:
        nodes = materialize(_summarize_neighbourhoods(edges))
        if nodes.filter(~col("settled")).isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
        edges = materialize(_small_star(materialize(_large_star(edges, nodes))))
