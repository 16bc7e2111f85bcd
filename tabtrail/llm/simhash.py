"""Near-duplicate detection by SimHash, with candidates pruned by the pigeonring principle (Qin and Xiao, 2018).

Partition the bits into a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, then some
segment starts a chain whose first ``l`` segments differ in at most ``l * d / m`` bits, for every ``l``. With
``m = 2d + 1`` the first two segments of that chain are equal, so they serve as a bucket key. Within a bucket, the
longer prefixes of the chain prune candidate pairs before the full Hamming distance is computed.

Fingerprints in an oversized bucket share its key, so the same principle applies to a ring of their remaining
bits. Buckets are split recursively this way until all are small, without losing any matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    create_map,
    get,
    inline,
    least,
    lit,
    lower,
    lpad,
    shiftrightunsigned,
    size,
    struct,
    xxhash64,
)

from tabtrail.errors import require_setting
from tabtrail.llm.batches import find_run_boundaries
from tabtrail.llm.columns import (
    MAX_DOC_ID,
    ascii_lower,
    transform_windows,
    let,
    select_texts,
    extract_words,
)
from tabtrail.llm.components import connected_components
from tabtrail.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
BUCKET_ROWS = 1024

_VOTE_BATCH_SIZE = 2**16 - 1
_BUCKET_COLUMNS = ["chain", "key"]


def _majority_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = batch["hashes"].values.to_numpy()
        offsets = batch["hashes"].offsets.to_numpy()
        votes = np.zeros((batch.num_rows, 64), np.int64)
        for row, (row_start, row_end) in enumerate(pairwise(offsets.tolist())):
            for start in range(row_start, row_end, _VOTE_BATCH_SIZE):
                bits = np.unpackbits(
                    values[start : min(start + _VOTE_BATCH_SIZE, row_end)].view(
                        np.uint8
                    )
                )
                votes[row] += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        majority = np.packbits(2 * votes > np.diff(offsets)[:, None]).view(np.int64)
        yield pa.record_batch({"doc_id": batch["doc_id"], "bits": majority})


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with its SimHash: the ``bits`` set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased, and every occurrence of a shingle counts. Text shorter than ``shingle_words``
    forms a single shingle, and text with no words has a zero fingerprint.
    """
    require_setting(shingle_words >= 1, "a shingle needs at least one word")

    def hash_shingles(words: Column) -> Column:
        def hash_shingle(start: Column) -> Column:
            return xxhash64(
                concat_ws(
                    " ",
                    *(get(words, start + offset) for offset in range(shingle_words)),
                )
            )

        return transform_windows(
            words, least(size(words), lit(shingle_words)), hash_shingle
        )

    hashed = select_texts(docs).select(
        "doc_id",
        let(extract_words(ascii_lower(col("text"))), hash_shingles).alias("hashes"),
    )
    return hashed.mapInArrow(_majority_bits, "doc_id long, bits long")


class Chain(NamedTuple):
    """A pigeonring chain: a mask of bits that must match, then increasing prefix masks with their distance limits."""

    equal: int
    prefixes: tuple[tuple[int, int], ...] = ()

    def refine(self, max_distance: int) -> list[Chain]:
        """Build a ring from this chain's unconstrained bits and return one chain per starting segment."""
        segment_count = 2 * max_distance + 1
        free_bits = [1 << bit for bit in range(64) if not self.equal >> bit & 1]
        segments = [
            sum(
                free_bits[
                    len(free_bits)
                    * i
                    // segment_count : len(free_bits)
                    * (i + 1)
                    // segment_count
                ]
            )
            for i in range(segment_count)
        ]
        chains = []
        for start in range(segment_count):
            masks = accumulate(segments[start:] + segments[:start])
            prefixes = [
                (mask, length * max_distance // segment_count)
                for length, mask in enumerate(masks, 1)
            ]
            equal_mask = self.equal | max(
                mask for mask, limit in prefixes if limit == 0
            )
            chains.append(
                Chain(
                    equal_mask,
                    tuple(
                        prefix for prefix in prefixes if 0 < prefix[1] < max_distance
                    ),
                )
            )
        return chains


def _buckets(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> tuple[DataFrame, list[Chain]]:
    """Assign fingerprints to bounded-size buckets so every close pair shares one. Return the rows and the chains."""
    chains, final_buckets = [], []
    pending_rows = nodes.withColumn("chain", lit(-1))
    pending_chains = {-1: Chain(0)}
    while pending_chains:
        child_map_args = []
        for parent_id, chain in pending_chains.items():
            children = chain.refine(max_distance)
            child_structs = (
                struct(
                    lit(chain_id).alias("chain"),
                    lit(np.uint64(child.equal).view(np.int64)).alias("equal"),
                )
                for chain_id, child in enumerate(children, len(chains))
            )
            child_map_args += [lit(parent_id), array(*child_structs)]
            chains += children
        rows = pending_rows.select(
            "bits", "node", inline(create_map(*child_map_args)[col("chain")])
        )
        rows = rows.withColumn("key", col("bits").bitwiseAND(col("equal")))
        # A bucket with too few free bits for another ring has too few distinct fingerprints to need splitting.
        needs_split = (col("count") > bucket_rows) & (
            64 - bit_count("equal") > 2 * max_distance
        )
        sizes = rows.groupBy(*_BUCKET_COLUMNS, "equal").count().filter(col("count") > 1)
        candidate_buckets = materialize(
            sizes.select(*_BUCKET_COLUMNS, needs_split.alias("splits"))
        )
        final_buckets.append(
            rows.join(
                candidate_buckets.filter(~col("splits")), _BUCKET_COLUMNS, "left_semi"
            ).drop("equal")
        )
        pending_chains = {
            n: chains[n]
            for (n,) in sorted(
                candidate_buckets.filter("splits").select("chain").distinct().collect()
            )
        }
        if pending_chains:
            pending_rows = materialize(
                rows.join(
                    candidate_buckets.filter("splits"), _BUCKET_COLUMNS, "left_semi"
                )
            )
    return reduce(DataFrame.unionByName, final_buckets), chains


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted input so that no bucket spans two batches."""
    carryover = []
    for batch in batches:
        rows = pa.concat_batches([*carryover, batch])
        if rows.num_rows:
            last_bucket_start = find_run_boundaries(
                *(rows[name].to_numpy() for name in _BUCKET_COLUMNS)
            )[-2]
            yield rows.slice(0, last_bucket_start)
            carryover = [rows.slice(last_bucket_start)]
    yield from carryover


def _find_close_pairs(
    rows: pa.RecordBatch, chains: Sequence[Chain], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield close node pairs within each bucket, comparing rows at increasing offsets across all buckets at once."""
    chain, key, bits, nodes = (
        rows[name].to_numpy() for name in (*_BUCKET_COLUMNS, "bits", "node")
    )
    masks, limits = (
        np.array([c.prefixes for c in chains], np.uint64).reshape(len(chains), -1, 2).T
    )
    bounds = find_run_boundaries(chain, key)
    bucket_end = np.repeat(bounds[1:], np.diff(bounds))
    active, offset = np.arange(rows.num_rows), 1
    while len(active := active[active + offset < bucket_end[active]]):
        left = active
        diff_bits = (bits[active] ^ bits[active + offset]).view(np.uint64)
        for mask, limit in zip(masks, limits, strict=True):
            viable = (
                np.bitwise_count(diff_bits & mask[chain[left]]) <= limit[chain[left]]
            )
            left, diff_bits = left[viable], diff_bits[viable]
        left = left[np.bitwise_count(diff_bits) <= max_distance]
        yield from zip(nodes[left].tolist(), nodes[left + offset].tolist(), strict=True)
        offset += 1


def _to_star_edges(pairs: Iterator[tuple[int, int]]) -> pa.RecordBatch:
    """Use union-find to reduce the pairs to at most one edge per node, preserving connectivity."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for pair in pairs:
        low, high = sorted(map(find_root, pair))
        if low != high:
            parents[high] = low
    edges = {"high": list(parents), "low": [find_root(node) for node in parents]}
    return pa.record_batch(edges, schema=pa.schema(dict.fromkeys(edges, pa.int64())))


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id``, the minimum id in each connected component of close fingerprints.

    Expects a materialized table of ``doc_id`` and ``bits``. Identical fingerprints are collapsed into one node
    before pairs are compared. ``bucket_rows`` affects only the execution plan.
    """
    require_setting(0 <= max_distance <= 7, "max_distance must be from 0 to 7")
    require_setting(bucket_rows >= 2, "a bucket must hold at least two rows")
    # A fingerprint found only in rows with a null id gets a surrogate id from the top of the id range.
    surrogate_id = MAX_DOC_ID - shiftrightunsigned(xxhash64("bits"), 16)
    min_id = F.min("doc_id")
    nodes = materialize(
        fingerprints.groupBy("bits").agg(coalesce(min_id, surrogate_id).alias("node"))
    )
    buckets, chains = _buckets(nodes, max_distance, bucket_rows)

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _rebatch_by_bucket(batches):
            yield _to_star_edges(_find_close_pairs(rows, chains, max_distance))

    sorted_buckets = buckets.repartition(*_BUCKET_COLUMNS).sortWithinPartitions(
        *_BUCKET_COLUMNS, "bits"
    )
    roots = connected_components(
        sorted_buckets.mapInArrow(build_edges, "high long, low long")
    )
    components = nodes.join(roots, "node", "left").select(
        "bits", coalesce("root", "node").alias("component_id")
    )
    return fingerprints.join(components, "bits")


def simhash_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id`` (the group's minimum
    ``doc_id``) and ``is_duplicate`` (another document represents the group). Other input columns are ignored.

    Null and empty texts have a zero fingerprint and are matched like any other. Duplicate rows get the same result.
    Rows with a null id are also matched but never represent a group; a group of only such rows gets an id near 2**63.
    """
    return group_fingerprints(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    ).select(
        "doc_id",
        lower(lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        "component_id",
        (~col("doc_id").eqNullSafe(col("component_id"))).alias("is_duplicate"),
    )
