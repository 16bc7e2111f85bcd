"""Group identical substrings within a text shard using the Burrows-Wheeler transform (BWT)."""

from __future__ import annotations

import numpy as np

from tabtrail.llm.batches import concat_ranges


def sort_rotations(data: np.ndarray, depth: int) -> np.ndarray:
    """Build the cyclic suffix array by prefix doubling, sorted by at least the first ``depth`` bytes.

    A full sort is unnecessary: backward search only counts bytes up to the interval boundaries of shorter strings.
    """
    keys = data.astype(np.uint64)
    for prefix_len in (1, 2, 4):
        keys = keys << 8 * prefix_len | np.roll(keys, -prefix_len)
    suffix_array, prefix_len = np.argsort(keys), 8
    while prefix_len < depth:
        sorted_keys = keys[suffix_array]
        ranks = np.zeros(len(data), np.uint64)
        ranks[suffix_array[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        keys = ranks << 32 | np.roll(ranks, -prefix_len)
        suffix_array = np.argsort(keys)
        prefix_len = 2 * prefix_len
    return suffix_array


def compute_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and its predecessor, capped at ``limit``.

    Uses breadth-first backward extension (Beller et al., 2013). Level ``l`` holds the row intervals of
    ``l``-byte substrings. Extending each substring with every byte that precedes it gives the next level. When
    an extended interval ends at an unvisited boundary, the rows on either side have an LCP of exactly ``l``.
    Only those intervals are extended further.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    lf_mapping, prev_occ, next_occ = (
        np.full(size, fill_value, np.int32) for fill_value in (0, -1, size)
    )
    lf_mapping[order] = np.arange(size)
    repeat_idx = np.flatnonzero(np.diff(bwt[order]) == 0)
    prev_occ[order[repeat_idx + 1]], next_occ[order[repeat_idx]] = (
        order[repeat_idx],
        order[repeat_idx + 1],
    )

    lcp = np.full(size + 1, limit, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.array([0]), np.array([size])
    for length in range(limit):
        sizes = ends - starts
        rows = concat_ranges(starts, sizes)
        # LF-mapping a byte's first and last occurrence in an interval gives the bounds of the extended interval.
        starts = np.sort(lf_mapping[rows[prev_occ[rows] < np.repeat(starts, sizes)]])
        ends = np.sort(lf_mapping[rows[next_occ[rows] >= np.repeat(ends, sizes)]]) + 1
        unvisited = lcp[ends] == limit
        starts, ends = starts[unvisited], ends[unvisited]
        lcp[ends] = length
    return lcp[:size]


def min_by_substring(data: np.ndarray, values: np.ndarray, length: int) -> np.ndarray:
    """For each position, return the minimum value across all positions that start with the same ``length`` bytes.

    ``data`` is treated as cyclic and must not be empty.
    """
    suffix_array = sort_rotations(data, length)
    group_starts = np.flatnonzero(
        compute_lcp_array(data[suffix_array - 1], length) < length
    )
    minima = np.empty_like(values)
    minima[suffix_array] = np.repeat(
        np.minimum.reduceat(values[suffix_array], group_starts),
        np.diff(group_starts, append=len(data)),
    )
    return minima
