"""Incremental token counting for edited documents.

Each document stores a segment tree. Leaves are runs of complete pre-tokens, and each node holds the
character and token counts of its subtree. An edit looks up the affected leaves by character offset,
with one character of context on each side. Only those leaves are re-encoded, and only their
ancestors are updated. The count always matches tokenizing the full text without special tokens.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    ranges,
    to_list_array,
)
from rowferry.llm.runtime import annotate, valid_text
from rowferry.llm.tokenizing import (
    CachedTokenizer,
    load_tokenizer,
    broadcast_vocabulary,
)
from rowferry.operators.joins import skew_join

_LEAF_SEGMENTS = 32
_TREE = "n_tokens long, char_sums array<int>, token_sums array<int>"


def build_count_trees(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add ``n_tokens`` and the segment tree columns ``char_sums`` and ``token_sums``.

    ``tokenizer_path`` points to a ``tokenizers`` file. Null text is treated as empty. Rows are
    counted independently, regardless of id.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def kernel(texts: pa.Array):
        return _trees_to_columns(
            list(
                map(
                    CountTree.over,
                    _build_leaves(load_tokenizer(definition.value), texts),
                )
            )
        )

    return annotate(docs, kernel, _TREE, valid_text())


def attach_edits(docs: DataFrame, edits: DataFrame) -> DataFrame:
    """Group edits by ``doc_id`` and join them to the documents as an ``edits`` array column.

    Each edit has a ``start``, ``length`` and ``replacement``. Rows that share an id each get all of
    its edits. Edits with a null or unmatched id are ignored.
    """
    sorted_edits = F.sort_array(
        F.collect_list(F.struct("start", "length", "replacement"))
    )
    edits_by_doc = edits.groupBy("doc_id").agg(sorted_edits.alias("edits"))
    return skew_join(docs.drop("edits"), edits_by_doc, ["doc_id"], "left")


def apply_edits(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Apply and drop the ``edits`` column, updating ``text``, ``n_tokens`` and the segment tree.

    An edit replaces ``length`` characters at ``start``, a zero-based offset into the original text,
    with ``replacement``. Edits are applied in (start, length) order and clipped to the text that
    earlier edits have not consumed. An edit with a null start is ignored, a null length is treated
    as 0, and a null replacement or text as empty. ``reencoded_chars`` reports how many characters
    were re-encoded.
    """
    definition = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def kernel(
        texts: pa.Array, edits: pa.Array, char_sums: pa.Array, token_sums: pa.Array
    ):
        (chars, offsets), (tokens, _) = from_list_array(char_sums), from_list_array(
            token_sums
        )
        trees = list(
            map(CountTree, np.split(np.column_stack([chars, tokens]), offsets[1:-1]))
        )
        texts, reencoded_chars = edit_texts(
            load_tokenizer(definition.value),
            texts.to_pylist(),
            trees,
            edits.to_pylist(),
        )
        return texts, reencoded_chars, *_trees_to_columns(trees)

    schema = f"text string, reencoded_chars long, {_TREE}"
    inputs = (valid_text(), "edits", "char_sums", "token_sums")
    return annotate(docs, kernel, schema, *inputs).drop("edits")


class CountTree:
    """Segment tree of (character, token) counts. Row 1 is the root; i has children 2i, 2i + 1."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def over(cls, leaves: np.ndarray) -> CountTree:
        width = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * width, 2), np.int32))
        tree._write(0, leaves)
        return tree

    @property
    def width(self) -> int:
        return len(self.sums) // 2

    def locate(self, offset: int) -> tuple[int, int, int]:
        """Return (index, start, end) of the leaf containing, or nearest to, a character offset."""
        char_count = self.sums[:, 0].item
        node = 1
        start = 0
        offset = max(min(offset, char_count(1) - 1), 0)
        for _ in range(self.width.bit_length() - 1):
            node *= 2
            if offset >= start + char_count(node):
                start, node = start + char_count(node), node + 1
        return node - self.width, start, start + char_count(node)

    def replace(self, first: int, count: int, leaves: np.ndarray) -> None:
        """Replace ``count`` leaves at ``first``, rebuilding the tree if too many are inserted."""
        if len(leaves) > 2 * count:
            old_leaves = self.sums[self.width :]
            tail = old_leaves[first + count :]
            self.sums = self.over(
                np.vstack([old_leaves[:first], leaves, tail[tail[:, 0] > 0]])
            ).sums
            return
        merged_leaves = np.zeros((count, 2), np.int32)
        np.add.at(
            merged_leaves, np.arange(len(leaves)) * count // max(len(leaves), 1), leaves
        )
        self._write(first, merged_leaves)

    def _write(self, first: int, leaves: np.ndarray) -> None:
        sums, low = self.sums, self.width + first
        high = low + len(leaves)
        sums[low:high] = leaves
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            sums[low:high] = (
                sums[2 * low : 2 * high : 2] + sums[2 * low + 1 : 2 * high : 2]
            )


class _Region(NamedTuple):
    """A range of leaves with its original character span and its replacement text."""

    first_leaf: int
    last_leaf: int
    start: int
    end: int
    text: str


def edit_texts(
    tokenizer: CachedTokenizer,
    texts: Sequence[str],
    trees: Sequence[CountTree],
    edits: Sequence[list[dict] | None],
) -> tuple[list[str], list[int]]:
    """Update the trees in place and return the edited texts and re-encoded character counts."""
    dirty_regions = [
        list(_iter_dirty_regions(*row)) for row in zip(texts, trees, edits, strict=True)
    ]
    region_texts = pa.array(
        [region.text for regions in dirty_regions for region in regions], pa.string()
    )
    new_leaves = _build_leaves(tokenizer, region_texts)

    # Replace right to left so that rebuilding a tree does not shift the pending leaf indices.
    for tree, regions in zip(reversed(trees), reversed(dirty_regions), strict=True):
        for region in reversed(regions):
            tree.replace(
                region.first_leaf,
                region.last_leaf - region.first_leaf + 1,
                new_leaves.pop(),
            )

    edited_texts = []
    for text, regions in zip(texts, dirty_regions, strict=True):
        edited_texts.append(
            _splice_edits(
                text, 0, len(text), [(r.start, r.end, r.text) for r in regions]
            )
        )
    return edited_texts, [
        sum(len(region.text) for region in regions) for regions in dirty_regions
    ]


def _iter_dirty_regions(
    text: str, tree: CountTree, edits: list[dict] | None
) -> Iterator[_Region]:
    """Yield the regions to re-encode. Characters at interior region boundaries are never edited."""
    groups: list[list] = []
    for start, end, replacement in _normalize_edits(edits or [], len(text)):
        first = tree.locate(start - 1)
        last = tree.locate(end)
        if not groups or first > groups[-1][1]:
            groups.append([first, last, []])
        groups[-1][1] = last
        groups[-1][2].append((start, end, replacement))
    for (first_leaf, start, _), (last_leaf, _, end), region_edits in groups:
        yield _Region(
            first_leaf,
            last_leaf,
            start,
            end,
            _splice_edits(text, start, end, region_edits),
        )


def _normalize_edits(edits: list[dict], size: int) -> Iterator[tuple[int, int, str]]:
    valid_edits = [edit for edit in edits if edit and edit["start"] is not None]
    end = 0
    for edit in sorted(
        valid_edits, key=lambda edit: (edit["start"], edit["length"] or 0)
    ):
        start = min(max(edit["start"], end), size)
        end = min(max(edit["start"] + (edit["length"] or 0), start), size)
        yield start, end, edit["replacement"] or ""


def _splice_edits(
    text: str, start: int, end: int, edits: Sequence[tuple[int, int, str]]
) -> str:
    parts = []
    for edit_start, edit_end, replacement in edits:
        parts += [text[start:edit_start], replacement]
        start = edit_end
    return "".join([*parts, text[start:end]])


def _build_leaves(tokenizer: CachedTokenizer, texts: pa.Array) -> list[np.ndarray]:
    """Return one array per text, with a (character count, token count) row for each leaf."""
    segments = tokenizer.segments(texts)
    leaf_counts = -(-segments.counts // _LEAF_SEGMENTS)
    leaf_starts = (
        np.repeat(segments.offsets[:-1], leaf_counts)
        + ranges(0, leaf_counts) * _LEAF_SEGMENTS
    )
    is_char_start = np.frombuffer(segments.data, np.uint8) & 0xC0 != 0x80
    chars = np.add.reduceat(is_char_start, segments.starts[leaf_starts], dtype=np.int32)
    tokens = np.add.reduceat(
        tokenizer.cache.counts(segments), leaf_starts, dtype=np.int32
    )
    leaves = np.column_stack([chars, tokens])
    return [
        leaves[start:end]
        for start, end in pairwise(lengths_to_offsets(leaf_counts).tolist())
    ]


def _trees_to_columns(trees: Sequence[CountTree]):
    offsets = lengths_to_offsets([len(tree.sums) for tree in trees])
    chars, tokens = np.concatenate([tree.sums for tree in trees]).T
    return (
        tokens[offsets[:-1] + 1],
        to_list_array(chars, offsets),
        to_list_array(tokens, offsets),
    )
