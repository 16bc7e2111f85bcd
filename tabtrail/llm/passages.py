"""Extract passages that may contain a repeated byte window, and assign identical windows the same routing key.

A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Identical windows have the same
anchor, and adjacent windows usually share one, so only about one anchor per ten bytes is shuffled. Windows whose
anchor occurs once in the corpus are unique and are dropped. The rest use the text chunk where the anchor first
occurs as their *route*, which co-locates the windows of a copied passage in a small number of fragments.

A hot (``crowded``) anchor would skew its route. Its windows are reshuffled by full-window hash, and those that
repeat are routed to the chunk of their own first occurrence. This bounds the number of distinct passages per
route for any corpus. Hashes only affect routing: a collision can add a passage but never drops one.

Documents are processed in blocks, with long documents split into overlapping parts. Each block emits each key
once, packed into one row per key bucket.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    substring,
    transform,
    xxhash64,
)

from tabtrail.llm.batches import (
    ODD_MULTIPLIER,
    to_list_array,
    mix64,
    concat_ranges,
    find_run_boundaries,
    to_utf8_buffers,
)
from tabtrail.llm.columns import document_key, let, coalesce_text

BLOCK_BYTES = 4 << 20
PART_BYTES = 1 << 18
CHUNK_BYTES = 512
HOT_ANCHOR_THRESHOLD = 256

_BLOCKS_PER_BUCKET = 4
_MAX_PASSAGE_BYTES = 4 * CHUNK_BYTES
_HASH_BATCH_SIZE = 1 << 15
_SHORT_MAX = 2**15 - 1
_UNIQUE, _CROWDED = -1, -2

_KEY_OCCURRENCE_SCHEMA = "bucket long, source long, keys array<int>, stretches array<short>, counts array<short>"
_ROUTE_SCHEMA = (
    "block long, whole boolean, crowded boolean, keys array<long>, routes array<long>"
)
_PASSAGE_SCHEMA = (
    "route long, digest binary, passage binary, first_id long,"
    " holders array<struct<id:long,version:long,start:long>>"
)
_HOLDERS_TYPE = pa.list_(
    pa.struct(dict.fromkeys(("id", "version", "start"), pa.int64()))
)


def _rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:], step)
        covered = covered + step
    return values


def _rolling_hashes(data: np.ndarray, width: int) -> np.ndarray:
    return _rolling_reduce(
        data * np.uint64(ODD_MULTIPLIER),
        width,
        lambda a, b, step: a * pow(ODD_MULTIPLIER, step, 2**64) + b,
    )


def _flatten_to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows in a block that share a key or route."""

    starts: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray

    @classmethod
    def concat(cls, parts: list[_WindowRuns]) -> _WindowRuns:
        return cls(*np.concatenate([np.empty((3, 0), np.int64), *parts], axis=1))

    def only(self, selector: np.ndarray) -> _WindowRuns:
        return _WindowRuns(*(column[selector] for column in self))

    def routed(self, route_table: pa.Table, whole: bool) -> _WindowRuns:
        """Return the runs with each key replaced by its route."""
        lookup = route_table.filter(pc.equal(route_table["whole"], whole))
        keys = np.append(_flatten_to_numpy(lookup["keys"]), 2**63 - 1)
        routes = np.append(_flatten_to_numpy(lookup["routes"]), _UNIQUE)
        order = np.argsort(keys)
        indices = order[np.searchsorted(keys[order], self.keys)]
        return self._replace(
            keys=np.where(keys[indices] == self.keys, routes[indices], _UNIQUE)
        )


@dataclass(frozen=True)
class _Block:
    """Document parts concatenated in a deterministic order, independent of input row order."""

    docs: pa.Table
    data: np.ndarray
    offsets: np.ndarray
    length: int
    buckets: int

    @classmethod
    def of(cls, rows: pa.Table, length: int, buckets: int) -> _Block:
        docs = rows.sort_by(
            [(name, "ascending") for name in ("id", "version", "skipped")]
        )
        return cls(
            docs, *to_utf8_buffers(docs["text"].combine_chunks()), length, buckets
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket in the upper 32 bits, so only the lower 32 are shuffled per key."""
        mixed = mix64(hashes)
        return ((mixed >> 32) % self.buckets << 32 | mixed & 0xFFFFFFFF).view(np.int64)

    def anchors(self) -> _WindowRuns:
        """Return all windows that lie within a single part, as runs keyed by anchor."""
        width = 1 << (2 * self.length // 3).bit_length() - 1
        row_ids = np.repeat(
            np.arange(self.docs.num_rows, dtype=np.int32), np.diff(self.offsets)
        )
        runs = []
        for start in range(0, len(self.data) - self.length + 1, _HASH_BATCH_SIZE):
            batch = slice(start, start + _HASH_BATCH_SIZE + self.length - 1)
            min_hashes = _rolling_reduce(
                _rolling_hashes(self.data[batch], width),
                self.length - width + 1,
                lambda a, b, _: np.minimum(a, b),
            )
            within_part = (
                row_ids[batch][: len(min_hashes)] == row_ids[batch][self.length - 1 :]
            )
            bounds = find_run_boundaries(min_hashes, within_part)
            run_starts = bounds[:-1]
            runs.append(
                _WindowRuns(
                    start + run_starts,
                    np.diff(bounds),
                    self._keys(min_hashes[run_starts]),
                ).only(within_part[run_starts])
            )
        return _WindowRuns.concat(runs)

    def crowded_windows(self, anchor_runs: _WindowRuns) -> _WindowRuns:
        """Return one run per window with a hot anchor, keyed by its full-window hash."""
        starts, sizes, _ = anchor_runs.only(anchor_runs.keys == _CROWDED)
        starts, runs = concat_ranges(starts, sizes), []
        for batch_starts in np.split(
            starts, find_run_boundaries(starts // _HASH_BATCH_SIZE)
        )[1:-1]:
            hashes = _rolling_hashes(
                self.data[batch_starts[0] : batch_starts[-1] + self.length], self.length
            )[batch_starts - batch_starts[0]]
            runs.append(
                _WindowRuns(
                    batch_starts, np.ones_like(batch_starts), self._keys(hashes)
                )
            )
        return _WindowRuns.concat(runs)

    def passages(self, routed_runs: _WindowRuns) -> pa.Table:
        """Merge adjacent runs with the same route, and return each distinct passage with all its occurrences."""
        starts, sizes, routes = routed_runs.only(np.argsort(routed_runs.starts))
        bounds = find_run_boundaries(routes, starts - (np.cumsum(sizes) - sizes))
        first_runs = bounds[:-1]
        last_runs = bounds[1:] - 1
        rows = np.searchsorted(self.offsets, starts[first_runs], "right") - 1
        part_offsets, *doc_keys = (
            self.docs[name].to_numpy()[rows] for name in ("skipped", "id", "version")
        )
        ends = starts[last_runs] + sizes[last_runs]
        doc_offsets = self.offsets[rows] - part_offsets
        spans = np.stack(
            [routes[first_runs], starts[first_runs], ends, doc_offsets, *doc_keys]
        )
        text = self.data.tobytes()
        occurrences = defaultdict(list)
        for route, span_start, span_end, offset, doc_id, version in spans.T.tolist():
            for start in range(span_start, span_end, _MAX_PASSAGE_BYTES):
                passage = text[
                    start : min(start + _MAX_PASSAGE_BYTES, span_end) + self.length - 1
                ]
                occurrences[route, passage].append((doc_id, version, start - offset))
        return pa.table(
            {
                "route": pa.array([route for route, _ in occurrences], pa.int64()),
                "digest": pa.array(
                    [xxhash.xxh3_128_digest(passage) for _, passage in occurrences],
                    pa.binary(),
                ),
                "passage": pa.array(
                    [passage for _, passage in occurrences], pa.binary()
                ),
                "first_id": pa.array(
                    [locations[0][0] for locations in occurrences.values()], pa.int64()
                ),
                "holders": pa.array(occurrences.values(), _HOLDERS_TYPE),
            }
        )


def _count_key_occurrences(block: int, runs: _WindowRuns) -> pa.Table:
    """Return the occurrence count and first chunk of each distinct key in a block."""
    starts, _, keys = runs.only(np.argsort(runs.keys))
    bounds = find_run_boundaries(keys)
    keys = keys[bounds[:-1]]
    first_chunks = np.minimum.reduceat(starts, bounds[:-1]) // CHUNK_BYTES
    bucket_bounds = find_run_boundaries(keys >> 32)
    return pa.table(
        {
            "bucket": keys[bucket_bounds[:-1]] >> 32,
            "source": np.full(len(bucket_bounds) - 1, block),
            "keys": to_list_array(bucket_bounds, keys.astype(np.int32)),
            "stretches": to_list_array(
                bucket_bounds, (first_chunks & _SHORT_MAX).astype(np.int16)
            ),
            "counts": to_list_array(
                bucket_bounds, np.minimum(np.diff(bounds), _SHORT_MAX).astype(np.int16)
            ),
        }
    )


def _assign_routes(occurrences: DataFrame, hot_threshold: int | None) -> DataFrame:
    """Return the routes of each block's repeated keys. Full-window keys are never marked as hot."""

    def route_bucket(bucket: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        blocks = np.repeat(
            rows["source"].to_numpy(), pc.list_value_length(rows["keys"]).to_numpy()
        )
        packed = np.sort(
            _flatten_to_numpy(rows["keys"]).astype(np.int64) << 32
            | np.arange(len(blocks))
        )
        order = packed & 0xFFFFFFFF
        keys = bucket[0].as_py() << 32 | packed >> 32 & 0xFFFFFFFF
        blocks = blocks[order]
        bounds = find_run_boundaries(keys)
        counts = np.add.reduceat(
            _flatten_to_numpy(rows["counts"])[order], bounds[:-1], dtype=np.int64
        )
        routes = np.minimum.reduceat(
            blocks << 16 | _flatten_to_numpy(rows["stretches"])[order], bounds[:-1]
        )
        routes = np.select(
            [counts == 1, counts >= (hot_threshold or np.inf)],
            [_UNIQUE, _CROWDED],
            routes,
        )
        routes = np.repeat(routes, np.diff(bounds))
        repeated = np.flatnonzero(routes != _UNIQUE)
        repeated = repeated[
            np.argsort(2 * blocks[repeated] + (routes[repeated] == _CROWDED))
        ]
        group_bounds = find_run_boundaries(
            blocks[repeated], routes[repeated] == _CROWDED
        )
        group_starts = repeated[group_bounds[:-1]]
        return pa.table(
            {
                "block": blocks[group_starts],
                "whole": np.full(len(group_starts), hot_threshold is None),
                "crowded": routes[group_starts] == _CROWDED,
                "keys": to_list_array(group_bounds, keys[repeated]),
                "routes": to_list_array(group_bounds, routes[repeated]),
            }
        )

    return occurrences.groupBy("bucket").applyInArrow(route_bucket, _ROUTE_SCHEMA)


def estimate_group_count(rows: DataFrame, column: str, group_bytes: int) -> int:
    """Estimate how many groups of ``group_bytes`` a column needs, with at least one per shuffle partition."""
    (total_bytes,) = rows.agg(F.sum(octet_length(column))).first()
    return max(
        math.ceil((total_bytes or 0) / group_bytes),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _split_documents(docs: DataFrame, length: int) -> DataFrame:
    """Split texts so each window is in exactly one part, tagged with its document key and offset (``skipped``)."""

    def split_into_parts(data: Column) -> Column:
        starts = sequence(lit(0), F.length(data), lit(PART_BYTES))
        return transform(
            starts, lambda start: substring(data, start + 1, PART_BYTES + length - 1)
        )

    split_docs = docs.select(
        document_key().alias("doc"),
        let(coalesce_text().cast("binary"), split_into_parts).alias("parts"),
    )
    exploded = split_docs.select("doc", posexplode("parts").alias("number", "text"))
    return exploded.select(
        "doc.*", (col("number") * PART_BYTES).alias("skipped"), "text"
    )


def build_routed_passages(
    docs: DataFrame, length: int, hot_threshold: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Build passages so that all occurrences of a repeated ``length``-byte substring share one ``route``.

    Returns one row per block and distinct ``passage``, with its ``digest``, its occurrences in ``holders``
    (document key and byte offset) and their minimum document id, ``first_id``.
    """
    block_count = estimate_group_count(docs, "text", BLOCK_BYTES)
    buckets = math.ceil(block_count / _BLOCKS_PER_BUCKET)
    block_id = pmod(xxhash64("id", "version", "skipped"), lit(block_count))
    blocks = (
        _split_documents(docs, length).withColumn("block", block_id).groupBy("block")
    )

    def count_anchors(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return _count_key_occurrences(
            key[0].as_py(), _Block.of(rows, length, buckets).anchors()
        )

    def count_hot_windows(
        key: tuple[pa.Scalar], rows: pa.Table, route_table: pa.Table
    ) -> pa.Table:
        block = _Block.of(rows, length, buckets)
        return _count_key_occurrences(
            key[0].as_py(),
            block.crowded_windows(block.anchors().routed(route_table, whole=False)),
        )

    def extract_passages(rows: pa.Table, route_table: pa.Table) -> pa.Table:
        block = _Block.of(rows, length, buckets)
        anchor_runs = block.anchors().routed(route_table, whole=False)
        all_runs = [
            anchor_runs,
            block.crowded_windows(anchor_runs).routed(route_table, whole=True),
        ]
        return block.passages(
            _WindowRuns.concat([runs.only(runs.keys >= 0) for runs in all_runs])
        )

    anchor_routes = _assign_routes(
        blocks.applyInArrow(count_anchors, _KEY_OCCURRENCE_SCHEMA), hot_threshold
    )
    hot_anchors = anchor_routes.filter("crowded").groupBy("block")
    window_routes = _assign_routes(
        blocks.cogroup(hot_anchors).applyInArrow(
            count_hot_windows, _KEY_OCCURRENCE_SCHEMA
        ),
        None,
    )
    return blocks.cogroup(
        anchor_routes.unionByName(window_routes).groupBy("block")
    ).applyInArrow(extract_passages, _PASSAGE_SCHEMA)
