"""Vectorized word n-gram hashing for batches of texts, without allocating a string per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from tabtrail.llm.batches import ODD_MULTIPLIER, mix64, to_utf8_buffers

_WORD_BYTES = {*(string.ascii_lowercase + string.digits).encode(), *range(128, 256)}
_WHITE_SPACE_BYTES = set(string.whitespace.encode())

# Byte-to-class lookup tables. A word is a maximal run of bytes of the same class; class 0 marks delimiters.
WORD_BYTE_CLASSES = bytes(byte in _WORD_BYTES for byte in range(256))
WORD_AND_PUNCTUATION_BYTE_CLASSES = bytes(
    1 if byte in _WORD_BYTES else 0 if byte in _WHITE_SPACE_BYTES else 2
    for byte in range(256)
)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.broadcast_to(np.uint64(base), count))


@dataclass(frozen=True)
class TokenizedBatch:
    """The words in a batch of texts, with ASCII letters lowercased. Word indices span the whole batch."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""
    rows: np.ndarray
    """The row index of the text that each word belongs to."""

    @classmethod
    def scan(
        cls, texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES
    ) -> TokenizedBatch:
        """Tokenize the texts and hash each word. Hashes are independent of word position."""
        raw_bytes, offsets = to_utf8_buffers(texts)
        data = raw_bytes.tobytes().lower()
        byte_classes = np.frombuffer(data.translate(class_table), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[offsets] = True
        run_offsets = np.flatnonzero(is_boundary)
        word_run_indices = np.flatnonzero(byte_classes[run_offsets[:-1]])
        starts = run_offsets[word_run_indices]
        ends = run_offsets[word_run_indices + 1]

        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(
            np.frombuffer(data, np.uint8) * _powers(ODD_MULTIPLIER, len(data)),
            out=prefix_sums[1:],
        )
        inverse_powers = _powers(pow(ODD_MULTIPLIER, -1, 2**64), len(data))[starts]
        bounds = np.searchsorted(starts, offsets)
        row_indices = np.repeat(np.arange(len(texts)), np.diff(bounds))
        return cls(
            data,
            starts,
            ends,
            mix64((prefix_sums[ends] - prefix_sums[starts]) * inverse_powers),
            bounds,
            row_indices,
        )

    def ngrams(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word index and hash of every n-gram of ``width`` words within a single text."""
        count = max(len(self.hashes) - width + 1, 0)
        hashes = self.hashes[:count]
        for offset in range(1, width):
            hashes = mix64(hashes) + self.hashes[offset : offset + count]
        start_indices = np.flatnonzero(
            self.rows[:count] == self.rows[width - 1 : width - 1 + count]
        )
        return start_indices, hashes[start_indices]
