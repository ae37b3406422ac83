"""An FM-index (Ferragina and Manzini, 2000) over the word sequences of one shard.

All operations are vectorized over arrays of positions, so all sequences are searched at once.
"""

from __future__ import annotations

import numpy as np

from rowferry.llm.arrays import lengths_to_offsets, run_start_mask


class _RankBitVector:
    """A packed bit vector with constant-time rank queries (number of ones before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        low_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_mask
        )


class WaveletTree:
    """A wavelet tree that encodes a sequence within one bit per symbol of its zero-order entropy.

    Symbols must be numbered by descending frequency. Their paths then form an order-preserving
    Shannon code, so a root-to-leaf traversal maps a position to its index in the sorted sequence.
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = np.maximum(np.ceil(np.log2(len(sequence) / counts)), 1).astype(
            np.int64
        )
        self._height = int(self._depths[-1])
        self._paths = lengths_to_offsets(1 << self._height - self._depths)[:-1]
        self._levels = []

        sorted_starts = lengths_to_offsets(counts)
        for level in range(self._height):
            first_symbol, next_first_symbol = np.searchsorted(
                self._depths, [level, level + 1], "right"
            )
            shift = self._height - level - 1
            children = self._paths[first_symbol:] >> shift
            item_children = self._paths.take(sequence) >> shift
            is_right = (item_children & 1).astype(bool)
            bits = _RankBitVector(is_right)

            # A child's offset in the next level is its base plus the rank of its bit in this level.
            child_starts = sorted_starts[first_symbol:-1][run_start_mask(children)]
            child_bits = np.arange(len(child_starts)) % 2
            node_starts = (
                child_starts[np.arange(len(child_starts)) - child_bits]
                - child_starts[0]
            )
            ones = bits.ones_before(node_starts)
            bases = (
                child_starts - np.where(child_bits, ones, node_starts - ones)
            ).astype(np.int32)
            self._levels.append((bits, child_starts[0], children[0], bases))

            ones = np.cumsum(is_right)
            ranks = np.where(is_right, ones - 1, np.arange(len(ones)) - ones)
            reordered = np.empty_like(sequence)
            reordered[
                bases.take(item_children - children[0]) + ranks - child_starts[0]
            ] = sequence
            sequence = reordered[sorted_starts[next_first_symbol] - child_starts[0] :]

    def sorted_places(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Compute the LF mapping: the count of smaller symbols plus equal ones before a position.

        ``positions`` has one column per symbol and any number of rows.
        """
        order = np.argsort(self._depths.take(symbols).astype(np.uint8), kind="stable")
        symbols = symbols[order]
        positions = positions.take(order, axis=1)
        paths = self._paths.take(symbols)
        first_active = np.searchsorted(
            self._depths.take(symbols), np.arange(self._height), "right"
        )
        for level, (bits, level_start, first_child, bases) in enumerate(self._levels):
            children = paths[first_active[level] :] >> self._height - level - 1
            level_positions = positions[:, first_active[level] :] - level_start
            ones = bits.ones_before(level_positions)
            ranks = np.where(children & 1, ones, level_positions - ones)
            positions[:, first_active[level] :] = (
                bases.take(children - first_child) + ranks
            )
        result = np.empty_like(positions)
        result[:, order] = positions
        return result


class FmIndex:
    """An index for counting pattern occurrences in sequences of non-negative word ids.

    Stores the Burrows-Wheeler transform in a wavelet tree, along with the longest common prefix
    (LCP) array. The text and the suffix array are discarded after construction.
    """

    def __init__(self, word_ids: np.ndarray, offsets: np.ndarray):
        # The highest id is an end-of-sequence sentinel and is never searched for.
        self._end = int(word_ids.max(initial=-1)) + 1
        text = np.insert(word_ids, offsets[1:], self._end)
        counts = np.bincount(text)
        self._symbols = np.argsort(np.argsort(-counts, kind="stable")).astype(np.int32)
        self._symbols[counts == 0] = -1

        text = self._symbols.take(text)
        suffix_array, self._common = _build_suffix_and_lcp_arrays(
            text, self._symbols[self._end]
        )
        self._symbols[self._end] = -1
        self._transform = WaveletTree(text.take(suffix_array - 1))
        self._size = len(text)
        self._wider_start = _previous_smaller_indices(self._common)
        self._wider_end = (
            self._size - _previous_smaller_indices(self._common[::-1])[::-1]
        )

    def matching_statistics(
        self, word_ids: np.ndarray, offsets: np.ndarray, least_count: int = 1
    ) -> np.ndarray:
        """Return the length of the longest match starting at each word.

        A match must occur at least ``least_count`` times. Backward search extends it to the left.
        When that fails, the match is shortened from the right to the next length that has more
        occurrences (Ohlebusch, Gog and Kügel, 2010).
        """
        symbols = self._symbols.take(np.minimum(word_ids, self._end))
        statistics = np.zeros(len(word_ids), np.int32)
        starts, positions = offsets[:-1], offsets[1:] - 1
        lengths = np.zeros(len(positions), np.int32)
        intervals = np.tile([[0], [self._size]], len(positions))
        while len(active := np.flatnonzero(positions >= starts)):
            starts = starts[active]
            positions = positions[active]
            lengths = lengths[active]
            intervals = intervals.take(active, axis=1)
            query_symbols = symbols.take(positions)
            extended = self._transform.sorted_places(
                np.maximum(query_symbols, 0), intervals
            )
            matched = (query_symbols >= 0) & (extended[1] - extended[0] >= least_count)
            intervals = np.where(matched, extended, intervals)
            lengths = lengths + matched
            retry_mask = ~matched & (lengths > 0)
            intervals[:, retry_mask], lengths[retry_mask] = self._shorten(
                *intervals[:, retry_mask]
            )
            statistics[positions] = lengths
            positions = positions - ~retry_mask
        return statistics

    def _shorten(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        bounds = np.where(self._common[starts] > self._common[ends], starts, ends)
        return (
            np.stack([self._wider_start[bounds], self._wider_end[bounds]]),
            self._common[bounds],
        )


def _build_suffix_and_lcp_arrays(
    text: np.ndarray, sentinel: int
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with its LCP array.

    Each end-of-sequence sentinel is treated as unique, so comparisons never cross a sequence end.
    """
    size = len(text)
    keys = text.astype(np.int64) * size + np.where(text == sentinel, np.arange(size), 0)
    ranks_by_level = []
    while True:
        suffix_array = np.argsort(keys)
        ranks = np.empty(size, np.int32)
        ranks[suffix_array] = (
            np.cumsum(run_start_mask(keys.take(suffix_array)), dtype=np.int32) - 1
        )
        if ranks[suffix_array[-1]] == size - 1:
            break
        keys = ranks.astype(np.int64) * size + np.roll(
            ranks, -(1 << len(ranks_by_level))
        )
        ranks_by_level.append(ranks)

    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        is_equal = ranks.take(suffix_array[:-1] + lcp) == ranks.take(
            suffix_array[1:] + lcp
        )
        lcp += is_equal.astype(np.int32) << level
    return suffix_array, np.pad(lcp, 1).astype(np.min_scalar_type(lcp.max(initial=0)))


def _previous_smaller_indices(values: np.ndarray) -> np.ndarray:
    """Return the index of each element's previous smaller value, or 0. ``values[0]`` must be 0."""
    previous = np.where(values > 0, np.arange(len(values), dtype=np.int32) - 1, 0)
    pending = np.flatnonzero(values)
    while len(pending := pending[values[previous[pending]] >= values[pending]]):
        previous[pending] = previous[previous[pending]]
    return previous
