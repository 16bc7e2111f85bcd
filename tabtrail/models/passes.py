"""Multi-pass tree aggregation, which every model here uses to read its training data.

Tasks convert Arrow batches to numpy arrays and accumulate fixed-size statistics. The partial sums are then
merged in a tree, so neither a task nor the driver receives more than ``FAN_IN`` of them.
"""

from __future__ import annotations

import math
import operator
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, spark_partition_id, xxhash64

FAN_IN = 32
TILE_ROWS = 2_048

# Partial sums are merged further before the driver collects them while their combined size exceeds this.
MAX_COLLECTED_BYTES = 6 << 20

Batch = dict[str, np.ndarray]
Sums = dict[Hashable, np.ndarray]
Combine = Callable[[np.ndarray, np.ndarray], np.ndarray]

_UNIFORM_STEPS = 2**53


def lot(key: Sequence[str], seed: int) -> Column:
    """Hash the key and seed to a uniform value in [0, 1), so sampling is stable across reruns and task retries."""
    return pmod(xxhash64(lit(seed), *key), lit(_UNIFORM_STEPS)) / _UNIFORM_STEPS


def derive_uniforms(base_uniforms: np.ndarray, draw_index: int) -> np.ndarray:
    """Derive deterministic uniform values in (0, 1) from each row's ``lot`` and ``draw_index`` using SplitMix64."""
    state = (base_uniforms * _UNIFORM_STEPS).astype(np.uint64) + (
        draw_index + 1
    ) * 0x9E3779B97F4A7C15 % 2**64
    state = (state ^ state >> 30) * 0xBF58476D1CE4E5B9
    state = (state ^ state >> 27) * 0x94D049BB133111EB
    return (((state ^ state >> 31) >> 11) | 1) / _UNIFORM_STEPS


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column to a numpy array, adding an axis for each level of equal-length lists."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    flattened = to_numpy(column.flatten())
    return flattened.reshape(len(column), -1, *flattened.shape[1:])


def to_batch(rows: pa.RecordBatch | pa.Table) -> Batch:
    """Convert all columns to numpy arrays, keyed by column name."""
    return {name: to_numpy(rows[name]) for name in rows.schema.names}


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list column with one list per row."""
    num_rows, num_cols = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(num_rows + 1, dtype=np.int32) * num_cols, matrix.ravel()
    )


def _merge_partial_sums(partials: Iterable[Sums], combine: Combine) -> Sums:
    sums: Sums = {}
    for partial_sums in partials:
        for name, value in partial_sums.items():
            sums[name] = combine(sums[name], value) if name in sums else value
    return sums


def _sum_per_task(
    rows: DataFrame, compute_stats: Callable[[Batch], Sums], combine: Combine
) -> DataFrame:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        tiles = (
            batch.slice(start, TILE_ROWS)
            for batch in batches
            for start in range(0, batch.num_rows, TILE_ROWS)
        )
        yield pa.record_batch(
            {
                "sums": [
                    pickle.dumps(
                        _merge_partial_sums(
                            map(compute_stats, map(to_batch, tiles)), combine
                        )
                    )
                ]
            }
        )

    return rows.mapInArrow(aggregate_partition, "sums binary")


def _smallest_finite_indices(values: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` smallest finite values, in ascending order of value."""
    finite_indices = np.flatnonzero(np.isfinite(values))
    return finite_indices[np.argsort(values[finite_indices], kind="stable")[:count]]


class MultiPassAggregator:
    """Aggregates a materialised DataFrame in one or more passes, caching it when used as a context manager."""

    def __init__(self, df: DataFrame, num_partitions: int | None = None):
        self._rows = df
        self._tasks = num_partitions or df.rdd.getNumPartitions()

    @classmethod
    def dealt(
        cls, df: DataFrame, row_index: Column, count: int, max_rows_per_task: int
    ) -> MultiPassAggregator:
        """Repartition ``count`` expensive rows round-robin by ``row_index`` into the fewest full task waves needed."""
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            count, parallelism * math.ceil(count / (parallelism * max_rows_per_task))
        )
        return cls(
            df.repartitionById(num_partitions, row_index.cast("int")), num_partitions
        )

    def __enter__(self) -> MultiPassAggregator:
        self._rows.persist()
        return self

    def __exit__(self, *_: object) -> None:
        self._rows.unpersist()

    def total(
        self,
        compute_stats: Callable[[Batch], Sums],
        combine: Combine = operator.add,
        bytes_per_task: int = 0,
    ) -> Sums:
        """Apply ``compute_stats`` to every batch of at most ``TILE_ROWS`` rows and combine the results by key.

        For large results, set ``bytes_per_task`` to the approximate size of one task's partial sums.
        """

        def merge_partials(batch: Batch) -> Sums:
            return _merge_partial_sums(map(pickle.loads, batch["sums"]), combine)

        partials_df, num_partitions = (
            _sum_per_task(self._rows, compute_stats, combine),
            self._tasks,
        )
        while num_partitions > FAN_IN or (
            num_partitions > 1 and num_partitions * bytes_per_task > MAX_COLLECTED_BYTES
        ):
            num_partitions = math.ceil(num_partitions / FAN_IN)
            indexed_df = partials_df.withColumn("task", spark_partition_id())
            partials_df = _sum_per_task(
                indexed_df.repartitionById(num_partitions, "task"),
                merge_partials,
                combine,
            )
        return _merge_partial_sums(
            (pickle.loads(row.sums) for row in partials_df.collect()), combine
        )

    def draw(self, compute_sampling_keys: Callable[[Batch], Sums], count: int) -> Sums:
        """Draw several samples from the whole table in one pass.

        Each named sample holds the ``features`` of the ``count`` rows with the smallest finite sampling keys.
        """

        def sample_batch(batch: Batch) -> Sums:
            selections = (
                (name, keys, _smallest_finite_indices(keys, count))
                for name, keys in compute_sampling_keys(batch).items()
            )
            return {
                name: np.column_stack([keys[indices], batch["features"][indices]])
                for name, keys, indices in selections
            }

        def merge_samples(*samples: np.ndarray) -> np.ndarray:
            rows = np.vstack(samples)
            return rows[_smallest_finite_indices(rows[:, 0], count)]

        return {
            name: rows[:, 1:]
            for name, rows in self.total(sample_batch, merge_samples).items()
        }
