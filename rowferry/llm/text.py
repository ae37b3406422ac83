"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from rowferry.llm.arrays import mix64, lengths_to_offsets, ranges, to_string_array

WHITE_SPACE = b" \t\n\v\f\r"

# Lookup tables that flag which byte values are part of a word.
NOT_SPACE = bytes(byte not in WHITE_SPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# Spans longer than this many bytes are rare enough to hash individually.
_LONG_SPAN = 128


@dataclass(frozen=True)
class Spans:
    """Byte ranges in a batch of texts. ``offsets[i:i + 2]`` bounds the spans of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: int) -> bytes:
        return self.data[self.starts[index] : self.ends[index]]

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @cached_property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def strings(self, selection: np.ndarray | slice = slice(None)) -> pa.Array:
        lengths = self.lengths[selection]
        data = np.frombuffer(self.data, np.uint8)[
            ranges(self.starts[selection], lengths)
        ]
        return to_string_array(data, lengths_to_offsets(lengths))

    def eight_bytes(
        self, offset: int, selection: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Read up to eight bytes at ``offset`` in each selected span as a little-endian uint64."""
        num_bytes = np.minimum(self.lengths[selection] - offset, 8)
        return self._numbers[self.starts[selection] + offset] & _LOW_BYTES[num_bytes]

    def hashes(self) -> np.ndarray:
        hashes = mix64(
            self.eight_bytes(0) + self.lengths.astype(np.uint64) * _HASH_MULTIPLIER
        )
        active = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_SPAN, 8):
            hashes[active] = mix64(hashes[active] + self.eight_bytes(offset, active))
            active = active[self.lengths[active] > offset + 8]
        for index in active:
            hashes[index] = xxhash.xxh3_64_intdigest(self[index])
        return hashes

    @cached_property
    def _numbers(self) -> np.ndarray:
        return np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))


def text_bytes(texts: pa.Array, suffix: str = "") -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``suffix``, and return the bytes and their offsets.

    Nulls are treated as empty strings.
    """
    texts = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", suffix
    )
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    return texts.buffers()[2][: offsets[-1]].to_pybytes(), offsets


def find_words(texts: pa.Array, word_bytes: bytes = NOT_SPACE) -> Spans:
    data, offsets = text_bytes(texts, " ")
    starts, ends = _find_runs(np.frombuffer(data.translate(word_bytes), bool))
    return Spans(data, starts, ends, np.searchsorted(starts, offsets))


def find_letter_words(texts: pa.Array) -> Spans:
    """Find runs of letters in any script, lowercased and encoded as UTF-32 (4 bytes per letter)."""
    strings = [f"{text or ''} " for text in texts.to_pylist()]
    letters = normalize_letters("".join(strings))
    starts, ends = _find_runs(letters != ord(" "))
    offsets = np.searchsorted(
        starts, lengths_to_offsets([len(string) for string in strings])
    )
    return Spans(letters.tobytes(), 4 * starts, 4 * ends, offsets)


def normalize_letters(text: str) -> np.ndarray:
    """Return the text's code points, with letters lowercased and non-letters replaced by spaces."""
    return _folded_code_points().take(np.frombuffer(text.encode("utf-32-le"), "<u4"))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``size`` words."""
    count = max(len(hashes) - size + 1, 0)
    ngrams = np.full(count, size, np.uint64)
    for shift in range(size):
        ngrams *= _HASH_MULTIPLIER
        ngrams += hashes[shift : shift + count]
    return mix64(ngrams)


def _find_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False))
    return boundaries[0::2].copy(), boundaries[1::2].copy()


@cache
def _folded_code_points() -> np.ndarray:
    table = np.full(sys.maxunicode + 1, ord(" "), "<u4")
    for letter in filter(str.isalpha, map(chr, range(len(table)))):
        table[ord(letter)] = ord(letter.lower()[0])
    return table
