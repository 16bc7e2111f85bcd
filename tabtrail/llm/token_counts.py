"""Incremental token counting that avoids re-tokenizing whole documents after edits.

Each document has a segment tree. A leaf is a short run of whole pre-tokens, and every node stores the character
and token counts of its subtree. An edit is located by character offset; only the affected leaves, plus the
context visible to the split pattern, are re-encoded, and their ancestors' sums are updated.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from tabtrail.llm.batches import slice_batches, to_python_strings
from tabtrail.llm.bitmaps import build_bitmap, bitmap_might_contain
from tabtrail.llm.bpe import PreTokenEncoder
from tabtrail.llm.columns import select_texts
from tabtrail.llm.pre_tokens import (
    LOOKAHEAD,
    PRE_TOKEN,
    split,
    replace_with_placeholders,
)
from tabtrail.sources.scratch import materialize

LEAF_PIECES = 64

_MAX_LEAF_GROWTH = 4
_BITS_PER_EDITED_ID = 64
_TREE_SCHEMA = "n_tokens long, char_sums array<int>, token_sums array<int>"


class Edit(NamedTuple):
    """A replacement of the code points in the range ``[start, end)``."""

    start: int
    end: int
    replacement: str


def _build_sum_tree(leaves: list[int]) -> list[int]:
    """Build an array-backed binary sum tree with root 1, where node ``i`` has children ``2i`` and ``2i + 1``."""
    width = 1 << max(len(leaves) - 1, 0).bit_length()
    nodes = [0] * width + leaves + [0] * (width - len(leaves))
    for node in range(width - 1, 0, -1):
        nodes[node] = nodes[2 * node] + nodes[2 * node + 1]
    return nodes


class SegmentTree:
    """Character and token counts of a text, summed over ranges of its pre-tokens. Leaves may be empty."""

    def __init__(self, chars: list[int], tokens: list[int]):
        self.chars, self.tokens = chars, tokens

    @classmethod
    def build(cls, pre_tokens: Sequence[str], encoder: PreTokenEncoder) -> SegmentTree:
        """Build a tree from all the pre-tokens of a text."""
        leaves = list(batched(pre_tokens, LEAF_PIECES))
        return cls(
            _build_sum_tree([len("".join(leaf)) for leaf in leaves]),
            _build_sum_tree(list(map(encoder.count, leaves))),
        )

    @property
    def width(self) -> int:
        return len(self.chars) // 2

    @property
    def n_tokens(self) -> int:
        return self.tokens[1]

    def locate(self, position: int) -> tuple[int, int]:
        """Return the index and start offset of the leaf at ``position``. The end of the text is past all leaves."""
        if position >= self.chars[1]:
            return self.width, self.chars[1]
        node, offset = 1, 0
        while 2 * node < len(self.chars):
            node *= 2
            if offset + self.chars[node] <= position:
                node, offset = node + 1, offset + self.chars[node]
        return node - self.width, offset

    def _replace(
        self, start: int, end: int, pre_tokens: Sequence[str], encoder: PreTokenEncoder
    ) -> None:
        """Distribute pre-tokens over the leaves in ``[start, end)``, adding leaves only if those would overflow."""
        fits = len(pre_tokens) <= (end - start) * LEAF_PIECES * _MAX_LEAF_GROWTH
        n_leaves = end - start if fits else len(pre_tokens) // LEAF_PIECES
        leaves = [
            pre_tokens[a:b]
            for a, b in pairwise(
                len(pre_tokens) * i // n_leaves for i in range(n_leaves + 1)
            )
        ]
        width = self.width
        for nodes, values in (
            (self.chars, map(len, map("".join, leaves))),
            (self.tokens, map(encoder.count, leaves)),
        ):
            low, high = width + start, width + end - 1
            nodes[low : high + 1] = values
            if not fits:
                nodes[:] = _build_sum_tree(nodes[width:])
                continue
            while low > 1:
                low, high = low // 2, high // 2
                nodes[low : high + 1] = (
                    nodes[2 * node] + nodes[2 * node + 1]
                    for node in range(low, high + 1)
                )

    def update(
        self, edited_text: str, edits: Sequence[Edit], encoder: PreTokenEncoder
    ) -> int:
        """Update the tree for the sorted, non-overlapping edits that produced ``edited_text``.

        Each scan starts at the last leaf boundary that an edit cannot have moved, consumes any further edits it
        reaches, and stops once a pre-token ends on an existing leaf boundary. Returns the number of characters
        re-encoded.
        """
        masked_text = replace_with_placeholders(edited_text)
        pending = deque(edits)
        shift = 0
        n_reencoded = 0
        while pending:
            start_leaf, offset = (
                self.locate(max(pending[0].start + shift - LOOKAHEAD, 0))
                if self.chars[1]
                else (0, 0)
            )
            pre_tokens = []
            length_delta = 0
            unchanged_from = None
            for match in PRE_TOKEN.finditer(masked_text, offset):
                pre_tokens.append(edited_text[match.start() : match.end()])
                while (
                    pending
                    and pending[0].start + shift + length_delta
                    < match.end() + LOOKAHEAD
                ):
                    edit = pending.popleft()
                    length_delta += len(edit.replacement) - (edit.end - edit.start)
                    unchanged_from = edit.end + shift + length_delta
                if unchanged_from is not None and match.end() >= unchanged_from:
                    end_leaf, boundary = self.locate(match.end() - length_delta)
                    if boundary == match.end() - length_delta and end_leaf > start_leaf:
                        break
            else:
                end_leaf = self.width
                pending.clear()
            self._replace(start_leaf, end_leaf, pre_tokens, encoder)
            shift = shift + length_delta
            n_reencoded = n_reencoded + sum(map(len, pre_tokens))
        return n_reencoded


def splice(text: str, requested_edits: Iterable[Edit]) -> tuple[str, list[Edit]]:
    """Return the edited text and the sorted edits, clipped to stay in bounds and avoid overlaps."""
    edits, parts, position = [], [], 0
    for start, end, replacement in sorted(requested_edits):
        start = min(max(start, position), len(text))
        parts += [text[position:start], replacement]
        position = min(max(end, start), len(text))
        edits.append(Edit(start, position, replacement))
    return "".join([*parts, text[position:]]), edits


def _tree_columns(trees: list[SegmentTree]) -> dict[str, pa.Array]:
    return {
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
        "char_sums": pa.array([tree.chars for tree in trees], pa.list_(pa.int32())),
        "token_sums": pa.array([tree.tokens for tree in trees], pa.list_(pa.int32())),
    }


def count_tokens(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """Return ``doc_id``, ``text``, ``n_tokens`` and the segment tree (``char_sums``, ``token_sums``) for each row.

    Persist the result to apply edits to it later. Null text becomes an empty string with zero tokens. Duplicate
    rows and null ids are preserved; other columns are ignored.
    """

    @arrow_udf(_TREE_SCHEMA)
    def build_trees(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PreTokenEncoder(vocabulary.value)
        for batch in slice_batches(
            pa.record_batch({"text": text_array}) for text_array in texts
        ):
            pre_tokenized_docs = list(map(split, to_python_strings(batch["text"])))
            encoder.learn(pre_tokenized_docs)
            yield pa.record_batch(
                _tree_columns(
                    [SegmentTree.build(doc, encoder) for doc in pre_tokenized_docs]
                )
            ).to_struct_array()

    return (
        select_texts(docs)
        .withColumn("tree", build_trees("text"))
        .select("doc_id", "text", "tree.*")
    )


def apply_edits(
    token_counts: DataFrame, edits: DataFrame, vocabulary: Broadcast
) -> DataFrame:
    """Apply text edits to the output of ``count_tokens``, or of an earlier call, and update its token counts.

    ``edits`` has ``doc_id``, ``start``, ``end`` and ``replacement``; offsets are code point positions in the text
    before any of these edits. Adds ``n_tokens_before``, ``n_edits`` and ``n_reencoded_chars``. Documents that the
    bitmap filter identifies as unedited are not shuffled.

    Offsets are clipped to the text bounds. If two edits overlap, the later one starts where the earlier one ends.
    Edits with the same range are ordered by replacement, and identical edits are deduplicated. A null replacement
    deletes the range. Edits with a null offset, or a null or unknown id, are ignored. Each edit applies to every
    row with its id.
    """

    def update_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PreTokenEncoder(vocabulary.value)
        for batch in slice_batches(batches):
            texts = to_python_strings(batch["text"])
            edits_by_row = batch["edits"].to_pylist()
            trees = list(
                map(
                    SegmentTree,
                    batch["char_sums"].to_pylist(),
                    batch["token_sums"].to_pylist(),
                )
            )
            n_edits = [0] * len(texts)
            n_reencoded = [0] * len(texts)
            for row, row_edits in enumerate(edits_by_row):
                if row_edits:
                    texts[row], applied_edits = splice(
                        texts[row], (Edit(**edit) for edit in row_edits)
                    )
                    n_edits[row], n_reencoded[row] = len(applied_edits), trees[
                        row
                    ].update(texts[row], applied_edits, encoder)
            edit_stats = {
                "n_edits": pa.array(n_edits),
                "n_reencoded_chars": pa.array(n_reencoded),
            }
            doc_columns = {
                "doc_id": batch["doc_id"],
                "text": pa.array(texts, pa.string()),
            }
            yield pa.record_batch(
                doc_columns
                | _tree_columns(trees)
                | {"n_tokens_before": batch["n_tokens"]}
                | edit_stats
            )

    edit_struct = struct(
        "start", "end", coalesce("replacement", lit("")).alias("replacement")
    )
    valid_edits = edits.dropna(subset=["doc_id", "start", "end"])
    edits_by_doc = materialize(
        valid_edits.groupBy("doc_id").agg(collect_set(edit_struct).alias("edits"))
    )
    id_hash = xxhash64(col("doc_id").cast("long"))
    may_change = bitmap_might_contain(
        token_counts.sparkSession,
        build_bitmap(edits_by_doc, id_hash, _BITS_PER_EDITED_ID),
        id_hash,
    )
    docs = token_counts.select("doc_id", "text", "n_tokens", "char_sums", "token_sums")
    schema = f"doc_id long, text string, {_TREE_SCHEMA}, n_tokens_before long, n_edits long, n_reencoded_chars long"
    # Never broadcast the edits: replacements may compress so well that their on-disk size understates memory use.
    updated = (
        docs.filter(may_change)
        .join(edits_by_doc.hint("merge"), "doc_id", "left")
        .mapInArrow(update_batches, schema)
    )
    return updated.union(
        docs.filter(~may_change).selectExpr("*", "n_tokens", "0L", "0L")
    )
