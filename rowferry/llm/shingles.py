"""Document shingle sets, stored as sorted arrays of 64-bit hashes, and their bitmap signatures."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowferry.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    run_start_mask,
    to_list_array,
)
from rowferry.llm.text import find_words, ngram_hashes

# Minimum signature bits per shingle, subject to a maximum signature size in 64-bit words.
_BITS_PER_SHINGLE = 4
_MAX_SIGNATURE_WORDS = 128


@dataclass(frozen=True)
class ShingleSets:
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build the shingle set of each text.

        A text shorter than ``shingle_words`` yields one shingle, or none if it has no words.
        """
        words = find_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        lengths = np.minimum(words.counts, shingle_words)
        ngrams = np.resize(ngram_hashes(word_hashes, shingle_words), len(words))
        for row in np.flatnonzero((lengths > 0) & (lengths < shingle_words)):
            start, end = words.offsets[row : row + 2]
            ngrams[start] = ngram_hashes(word_hashes[start:end], end - start)[0]

        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        hashes = ngrams.view(np.int64).take(ranges(words.offsets[:-1], counts))
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        return cls(hashes, offsets).subset(
            run_start_mask(offsets_to_parent_indices(offsets), hashes)
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def subset(self, mask: np.ndarray) -> ShingleSets:
        return ShingleSets(self.hashes[mask], lengths_to_offsets(mask)[self.offsets])

    def lists(self) -> pa.Array:
        return to_list_array(self.hashes, self.offsets)

    def digests(self) -> list[bytes | None]:
        """Return a 128-bit digest of each set, or None for an empty set."""
        sets = np.split(self.hashes, self.offsets[1:-1])
        return [
            xxhash.xxh3_128_digest(hashes) if len(hashes) else None for hashes in sets
        ]

    def signatures(self) -> pa.Array:
        """Build bitmaps in which each shingle flips one bit (Sandes, Teodoro and Melo, 2020).

        The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
        difference of their sets.
        """
        min_words = np.clip(
            self.sizes * _BITS_PER_SHINGLE / 64, 1, _MAX_SIGNATURE_WORDS
        )
        bits = 64 << np.ceil(np.log2(min_words)).astype(np.int64)
        starts = lengths_to_offsets(bits)
        rows = offsets_to_parent_indices(self.offsets)
        flips = np.bincount(
            starts[rows] + (self.hashes & bits[rows] - 1), minlength=starts[-1]
        )
        return to_list_array(np.packbits(flips % 2 == 1).view(np.int64), starts // 64)


def fold_signatures(signatures: pa.ChunkedArray) -> np.ndarray:
    """XOR-fold all signatures to the width of the narrowest, returning one row per signature."""
    words, offsets = from_list_array(signatures)
    width = np.diff(offsets).min()
    return np.bitwise_xor.reduceat(words.reshape(-1, width), offsets[:-1] // width)


def intersection_sizes(left: pa.Array, right: pa.Array) -> list[int]:
    """Return the row-wise intersection sizes of two columns of sorted, non-empty hash arrays."""

    def split_rows(hash_lists: pa.Array) -> list[np.ndarray]:
        hashes, offsets = from_list_array(hash_lists)
        return np.split(hashes, offsets[1:-1])

    return [
        np.count_nonzero(
            right_row.take(right_row.searchsorted(left_row), mode="clip") == left_row
        )
        for left_row, right_row in zip(split_rows(left), split_rows(right), strict=True)
    ]
