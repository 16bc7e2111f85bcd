"""Byte-level BPE as a monoid: the encodings of two halves combine into the encoding of the full text.

Text is recursively halved into short leaves, ignoring word boundaries. Adjacent chunks are joined by re-encoding
a window around their boundary. The window doubles until everything outside it is provably unaffected:

- Pre-tokens. The split pattern has no lookbehind and reads at most ``LOOKAHEAD`` characters past a match. Once a
  new split point matches an old one at least that far from the window's end, the remaining splits are unchanged.
- Tokens within a pre-token. A token sequence is the encoding of its bytes if and only if each adjacent pair is.
  Once re-encoding leaves the window's first and last tokens unchanged, every pair is known to be valid.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import accumulate, chain, filterfalse, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from tabtrail.errors import MissingInputError, require_setting
from tabtrail.llm.batches import (
    to_list_array,
    slice_batches,
    to_python_strings,
    to_utf8_buffers,
)
from tabtrail.llm.columns import select_texts
from tabtrail.llm.pre_tokens import LOOKAHEAD, split

LEAF_SIZE = 1024
MAX_VOCABULARY_BYTES = 32 << 20

_MAX_CACHE_ENTRIES = 500_000
_MAX_CACHED_LENGTH = 64
_ID_BYTES = 4
_NO_PAIR = 2**31 - 1


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a BPE rank file with one base64 token and its ID per line. All 256 single bytes must be tokens."""
    file = Path(path)
    if not file.is_file():
        raise MissingInputError(f"{path} is missing or unreadable")
    require_setting(
        file.stat().st_size <= MAX_VOCABULARY_BYTES,
        f"{path} is too large for a vocabulary",
    )
    entries = (line.split() for line in file.read_bytes().splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    require_setting(
        all(bytes([byte]) in ranks for byte in range(256)),
        f"{path} cannot encode every byte",
    )
    return ranks


def load_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a rank file on the driver and broadcast it, so executors do not need a copy of the file."""
    return spark.sparkContext.broadcast(read_ranks(path))


class PreTokenEncoder(dict[str, bytes]):
    """Maps pre-tokens to token IDs packed as 32-bit integers, encoding on lookup and caching recent short ones."""

    def __init__(self, ranks: Mapping[bytes, int]):
        super().__init__()
        self._ranks = ranks

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode()
        ids = array(
            "i", [self._ranks[data]] if data in self._ranks else self.merge(data)
        ).tobytes()
        if len(piece) <= _MAX_CACHED_LENGTH and len(self) < 2 * _MAX_CACHE_ENTRIES:
            self[piece] = ids
        return ids

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable ID pairs and their ranks. The last rank is the sentinel for all other pairs."""
        ranks = self._ranks
        pair_ranks = {
            ranks[token[:split_at]] << 32 | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        return pd.Index(pair_ranks, dtype=np.int64), np.array(
            [*pair_ranks.values(), _NO_PAIR]
        )

    def learn(self, piece_lists: Iterable[list[str]]) -> None:
        """Warm the cache by running a vectorized ``merge`` over all uncached short pre-tokens.

        Pre-tokens of equal length form the rows of a matrix. Each step merges the lowest-ranked pair in every
        row, then stacks the unfinished rows with the pre-tokens of the next shorter length.
        """
        if len(self) >= _MAX_CACHE_ENTRIES:
            self.clear()
        uncached = filterfalse(self.__contains__, set().union(*piece_lists))
        pieces = [
            piece
            for piece in uncached
            if len(piece) <= _MAX_CACHED_LENGTH and piece.encode() not in self._ranks
        ]
        (pairs, pair_ranks), (data, offsets) = self._pairs, to_utf8_buffers(
            pa.array(pieces, pa.string())
        )
        byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])[data]
        cache_keys = np.array(pieces, object)
        sizes = np.diff(offsets)
        rows = np.empty(0, np.int64)
        ids = np.empty((0, sizes.max(initial=0)), np.int64)
        for width in range(ids.shape[1], 0, -1):
            new_rows = np.flatnonzero(sizes == width)
            rows = np.append(rows, new_rows)
            ids = np.vstack([ids, byte_ids[offsets[new_rows, None] + np.arange(width)]])
            ranks = np.full_like(ids, _NO_PAIR)
            ranks[:, :-1].flat = pair_ranks[
                pairs.get_indexer((ids[:, :-1] << 32 | ids[:, 1:]).ravel())
            ]
            best_pos = ranks.argmin(axis=1, keepdims=True)
            merged_ids = np.take_along_axis(ranks, best_pos, axis=1)
            done = merged_ids[:, 0] == _NO_PAIR
            packed_ids = (
                ids[done].astype(np.int32).view(f"V{width * _ID_BYTES}").ravel()
            )
            self.update(
                zip(cache_keys[rows[done]].tolist(), packed_ids.tolist(), strict=True)
            )
            np.put_along_axis(ids, best_pos, merged_ids, axis=1)
            rows = rows[~done]
            ids = np.where(np.arange(width - 1) <= best_pos, ids[:, :-1], ids[:, 1:])[
                ~done
            ]

    def count(self, pieces: Sequence[str]) -> int:
        """Return the total number of tokens in the given pre-tokens."""
        return len(b"".join(map(self.__getitem__, pieces))) // _ID_BYTES

    def merge(self, data: bytes) -> list[int]:
        """Encode bytes by repeatedly merging the lowest-ranked adjacent pair, choosing the leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, i, i + 2)
            for i in range(size - 1)
            if (rank := get_rank(data[i : i + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if middle and next_pos[middle] == end:
                next_pos[start], next_pos[middle], prev_pos[end] = end, 0, start
                if (
                    start
                    and (rank := get_rank(data[prev_pos[start] : end])) is not None
                ):
                    heappush(heap, (rank, prev_pos[start], end))
                if (
                    end < size
                    and (rank := get_rank(data[start : next_pos[end]])) is not None
                ):
                    heappush(heap, (rank, start, next_pos[end]))
        return [
            get_rank(data[start : next_pos[start]])
            for start in range(size)
            if next_pos[start]
        ]


class EncodedChunk(NamedTuple):
    """An independently encoded chunk of text: its pre-tokens and the packed token IDs of each."""

    pieces: list[str]
    ids: list[bytes]


def _resplit_boundary(tail: list[str], right: list[str]) -> tuple[list[str], int]:
    """Return the pre-tokens that replace ``tail`` and a prefix of ``right``, and the length of that prefix."""
    boundary, width = sum(map(len, tail)), 2
    while width < len(right):
        window = "".join(tail + right[:width])
        new_pieces = split(window)
        old_ends = {
            end: count
            for count, end in enumerate(
                accumulate(map(len, right[:width]), initial=boundary)
            )
        }
        for count, end in enumerate(accumulate(map(len, new_pieces)), 1):
            if end in old_ends and end + LOOKAHEAD <= len(window):
                return new_pieces[:count], old_ends[end]
        width *= 2
    return split("".join(tail + right)), len(right)


class TreeCodec:
    """Encodes and decodes by tree reduction. The leaf size does not affect the output."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_size: int = LEAF_SIZE):
        self._ranks = ranks
        self._leaf_size = leaf_size
        self._pieces = PreTokenEncoder(ranks)
        self._bytes = np.full(max(ranks.values()) + 1, None, object)
        for token, rank in ranks.items():
            self._bytes[rank] = token
        self._known = np.not_equal(self._bytes, None)

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Return the token IDs for each text. Strings that look like special tokens are encoded as ordinary text."""
        leaves_per_text = list(map(self.leaves, texts))
        self._pieces.learn(chain.from_iterable(leaves_per_text))
        return [
            np.frombuffer(b"".join(self.reduce(leaves).ids), np.int32)
            for leaves in leaves_per_text
        ]

    def leaves(self, text: str) -> list[list[str]]:
        """Recursively halve the text into leaf-sized chunks and pre-tokenize each independently."""
        if len(text) <= self._leaf_size:
            return [split(text)]
        return self.leaves(text[: len(text) // 2]) + self.leaves(text[len(text) // 2 :])

    def reduce(self, leaves: list[list[str]]) -> EncodedChunk:
        """Recursively encode each half of the leaves and join the results."""
        if len(leaves) == 1:
            return EncodedChunk(
                leaves[0], list(map(self._pieces.__getitem__, leaves[0]))
            )
        return self.join(
            self.reduce(leaves[: len(leaves) // 2]),
            self.reduce(leaves[len(leaves) // 2 :]),
        )

    def join(self, left: EncodedChunk, right: EncodedChunk) -> EncodedChunk:
        """Combine two adjacent chunks. The operation is associative, with the empty chunk as its identity."""
        if not left.pieces or not right.pieces:
            return left if left.pieces else right
        new_pieces, n_replaced = _resplit_boundary(
            left.pieces[-LOOKAHEAD:], right.pieces
        )
        boundary_piece = left.pieces[-1] + right.pieces[0]
        ids = [
            (
                self._fuse(array("i", left.ids[-1]), array("i", right.ids[0]))
                if piece == boundary_piece and piece.encode() not in self._ranks
                else self._pieces[piece]
            )
            for piece in new_pieces
        ]
        return EncodedChunk(
            left.pieces[:-LOOKAHEAD] + new_pieces + right.pieces[n_replaced:],
            left.ids[:-LOOKAHEAD] + ids + right.ids[n_replaced:],
        )

    def _fuse(self, left: array, right: array) -> bytes:
        """Compute a pre-token's packed IDs from the IDs of its two parts."""
        n_left = n_right = 1
        while True:
            window = left[-n_left:] + right[:n_right]
            merged_ids = self._pieces.merge(b"".join(self._bytes[window]))
            left_stable = n_left >= len(left) or merged_ids[0] == window[0]
            right_stable = n_right >= len(right) or merged_ids[-1] == window[-1]
            if left_stable and right_stable:
                return (
                    left[:-n_left] + array("i", merged_ids) + right[n_right:]
                ).tobytes()
            n_left = n_left * (1 if left_stable else 2)
            n_right = n_right * (1 if right_stable else 2)

    def knows(self, ids: np.ndarray) -> bool:
        """Return whether all IDs are in the vocabulary."""
        return not len(ids) or bool(
            ids.min() >= 0 and ids.max() < len(self._known) and self._known[ids].all()
        )

    def decode(self, ids: np.ndarray) -> bytes:
        """Decode in-vocabulary IDs to bytes by tree reduction."""
        if len(ids) <= self._leaf_size:
            return b"".join(self._bytes[ids].tolist())
        return self.decode(ids[: len(ids) // 2]) + self.decode(ids[len(ids) // 2 :])


def encode_documents(
    docs: DataFrame, vocabulary: Broadcast, leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Tokenize each row's full text without a shuffle, returning ``doc_id`` and ``token_ids``.

    Null or empty text produces no tokens. Duplicate rows and null document IDs are kept; other columns are ignored.
    """
    require_setting(leaf_size >= 1, "leaf_size must be positive")

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(vocabulary.value, leaf_size)
        for batch in slice_batches(batches):
            ids = codec.encode(to_python_strings(batch["text"]))
            token_ids = to_list_array(
                np.cumsum([0, *map(len, ids)]), np.concatenate(ids)
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "token_ids": token_ids})

    return select_texts(docs).mapInArrow(
        encode_batches, "doc_id long, token_ids array<int>"
    )


def decode_documents(encoded_df: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Decode each row's token IDs, returning ``doc_id``, ``token_ids`` and the ``decoded`` bytes.

    The output is binary because a token sequence may end mid-character. A null list is treated as empty.
    A list with a null or unknown ID decodes to null. Duplicate rows are kept; other columns are ignored.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = TreeCodec(vocabulary.value)
        for batch in slice_batches(batches, "token_ids"):
            flat_ids, offsets = (
                batch["token_ids"].flatten().fill_null(-1).to_numpy(),
                batch["token_ids"].offsets.to_numpy(),
            )
            rows = (
                flat_ids[start:end] for start, end in pairwise(offsets - offsets[0])
            )
            decoded = [codec.decode(ids) if codec.knows(ids) else None for ids in rows]
            yield batch.append_column("decoded", pa.array(decoded, pa.binary()))

    ids = coalesce("token_ids", F.array()).try_cast("array<int>").alias("token_ids")
    return encoded_df.select(col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id long, token_ids array<int>, decoded binary"
    )
