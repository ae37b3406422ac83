"""Cached tokenization whose cost scales with a corpus's vocabulary rather than its length.

Texts are split into segments at boundaries that no token can span. Most segments are repeated
words, so only cache misses are sent to the tokenizer, and the ids are identical to those from
encoding the full text. The tokenizer's per-input overhead is about the cost of encoding one word,
so uncached words are batched into a single input when the token ids mark word endings.
"""

from __future__ import annotations

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from rowferry.llm.arrays import (
    from_list_array,
    mix64,
    lengths_to_offsets,
    ranges,
    to_list_array,
)
from rowferry.llm.text import WHITE_SPACE, Spans, text_bytes

# Split pattern for BPE vocabularies with an end-of-word suffix. Like the byte-level pattern, it
# ends a pre-token where whitespace starts and where punctuation follows a letter.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}

_LINE_WORDS = 32

# Normalizers whose effect never crosses a segment boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

_SPLIT_TABLE = np.zeros((256, 256), bool)
_SPLIT_TABLE[:, list(WHITE_SPACE)] = True
_SPLIT_TABLE[list(WHITE_SPACE), :] = False
_SPLIT_TABLE[np.ix_(list(string.ascii_letters.encode()), list(b"!#$%&*,.:;?"))] = True

# Lookup table for the last two UTF-8 bytes of non-ASCII whitespace characters.
_MULTIBYTE_SPACE_ENDS = np.zeros((256, 256), bool)
for _space in filter(str.isspace, map(chr, range(128, 0x3001))):
    _MULTIBYTE_SPACE_ENDS[tuple(_space.encode()[-2:])] = True


def tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in the ``TOKENIZER_DIR`` directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[bytes]:
    """Broadcast a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def find_split_points(data: bytes, split_table: np.ndarray) -> np.ndarray:
    """Return the byte offsets where ``split_table[previous byte, next byte]`` is true."""
    pairs = np.ndarray(max(len(data) - 1, 0), ">u2", data, strides=(1,))
    return np.flatnonzero(split_table.ravel().take(pairs)) + 1


def split_segments(data: bytes, offsets: np.ndarray, split_points: np.ndarray) -> Spans:
    """Partition texts into segments at ``split_points``. An empty text has no segments."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[split_points] = is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class SegmentCache:
    """Direct-mapped cache of token ids for recently seen segments, using about 60 MB.

    Each slot stores a short segment's bytes and length and the location of its ids in a pool. A
    collision evicts the existing entry, and the cache is cleared when the pool is full. ``encode``
    maps an array of segments to an array of token id lists.
    """

    _SLOT_BITS = 20
    _KEY_BYTES = 23
    _POOL_IDS = 6_000_000

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode = encode
        self._slots = np.zeros((1 << self._SLOT_BITS, 4), np.uint64)
        self._pool = np.zeros(self._POOL_IDS, np.int32)
        self._used = 0

    def ids(self, segments: Spans) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all segments and each text's offset into them."""
        starts, counts = self._find(segments)
        return (
            self._pool[ranges(starts, counts)],
            lengths_to_offsets(counts)[segments.offsets],
        )

    def counts(self, segments: Spans) -> np.ndarray:
        return self._find(segments)[1]

    def _find(self, segments: Spans) -> tuple[np.ndarray, np.ndarray]:
        if self._used + len(segments.data) > self._POOL_IDS:
            self._slots.fill(0)
            self._used = 0
        key0, key1, key2 = self._keys(segments)
        slots = (mix64(key0 ^ mix64(key1 + 3 * key2)) >> 64 - self._SLOT_BITS).view(
            np.int64
        )
        entries = self._slots.take(slots, axis=0)
        is_hit = (
            (entries[:, 0] == key0) & (entries[:, 1] == key1) & (entries[:, 2] == key2)
        )

        misses = np.flatnonzero(~is_hit)
        uncached = segments.strings(misses).dictionary_encode()
        pool_refs = self._add(self._encode(uncached.dictionary))[
            uncached.indices.to_numpy()
        ]
        entries[misses] = np.column_stack(
            [key0[misses], key1[misses], key2[misses], pool_refs]
        )
        cacheable = misses[segments.lengths[misses] <= self._KEY_BYTES]
        self._slots[slots[cacheable]] = entries[cacheable]
        packed_refs = entries[:, 3].astype(np.int64)
        return packed_refs >> 32, packed_refs & 0xFFFFFFFF

    def _keys(self, segments: Spans) -> np.ndarray:
        keys = np.zeros((3, len(segments)), np.uint64)
        keys[0] = segments.eight_bytes(0)
        for row in (1, 2):
            long_indices = np.flatnonzero(segments.lengths > 8 * row)
            keys[row, long_indices] = segments.eight_bytes(8 * row, long_indices)
        keys[2] = keys[2] << 8 | np.minimum(segments.lengths, 255).astype(np.uint64)
        return keys

    def _add(self, encoded: pa.Array) -> np.ndarray:
        ids, offsets = from_list_array(encoded)
        offsets += self._used
        if offsets[-1] > len(self._pool):
            self._pool = np.resize(self._pool, offsets[-1])
        self._pool[self._used : offsets[-1]] = ids
        self._used = offsets[-1]
        return (offsets[:-1] << 32 | np.diff(offsets)).astype(np.uint64)


class CachedTokenizer:
    """Caching tokenizer built from a ``tokenizers`` definition. Does not add special tokens.

    If the definition's pre-token boundaries are unknown, each text is treated as a single segment.
    """

    def __init__(self, definition: bytes):
        config = json.loads(definition)
        self._can_cut = _supports_segmentation(config)
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._ends_word = (
            _word_end_mask(config, self._tokenizer) if self._can_cut else None
        )
        self.cache = SegmentCache(self._encode)

    def segments(self, texts: pa.Array) -> Spans:
        """Split texts into runs of complete pre-tokens.

        Each split point depends only on its two adjacent characters.
        """
        data, offsets = text_bytes(texts)
        if not self._can_cut:
            return split_segments(data, offsets, offsets)
        split_points = find_split_points(data, _SPLIT_TABLE)
        values = np.frombuffer(data, np.uint8)
        in_whitespace = _MULTIBYTE_SPACE_ENDS[
            values[split_points - 2], values[split_points - 1]
        ]
        return split_segments(data, offsets, split_points[~in_whitespace])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return self.cache.ids(self.segments(texts))

    def _encode(self, segments: pa.Array) -> pa.Array:
        if self._ends_word is None:
            return self._encode_each(segments)
        word_indices, word_token_ids = self._encode_words(segments)
        other_indices = np.delete(np.arange(len(segments)), word_indices)
        encoded = pa.concat_arrays(
            [word_token_ids, self._encode_each(segments.take(other_indices))]
        )
        return encoded.take(np.argsort(np.concatenate([word_indices, other_indices])))

    def _encode_words(self, segments: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Encode single-word segments in space-joined lines and return their indices and ids."""
        trimmed = pc.ascii_ltrim_whitespace(segments)
        indices = np.flatnonzero(
            pc.utf8_is_alpha(trimmed).to_numpy(zero_copy_only=False)
        )
        line_offsets = np.append(np.arange(0, len(indices), _LINE_WORDS), len(indices))
        lines = pc.binary_join(to_list_array(trimmed.take(indices), line_offsets), " ")
        ids, offsets = from_list_array(self._encode_each(lines))

        # Expect one end-of-word token per word. Skip lines where normalization split a word.
        is_aligned = np.diff(
            lengths_to_offsets(self._ends_word[ids])[offsets]
        ) == np.diff(line_offsets)
        indices = indices[is_aligned.repeat(np.diff(line_offsets))]
        ids = ids[is_aligned.repeat(np.diff(offsets))]
        return indices, to_list_array(
            ids, np.append(0, np.flatnonzero(self._ends_word[ids]) + 1)
        )

    def _encode_each(self, texts: pa.Array) -> pa.Array:
        inputs = texts.to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(inputs, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def load_tokenizer(definition: bytes) -> CachedTokenizer:
    """Return the Python worker's shared tokenizer, whose cache is reused across tasks."""
    # Spark allocates one core per task, so stop the tokenizer from starting a thread per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedTokenizer(definition)


def _steps(definition: dict, stage: str, steps_key: str) -> list[dict]:
    return (
        definition[stage].get(steps_key, [definition[stage]])
        if definition.get(stage)
        else []
    )


def _supports_segmentation(definition: dict) -> bool:
    def is_split_safe(token: dict) -> bool:
        needs_context = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not needs_context and not len(
            find_split_points(token["content"].encode(), _SPLIT_TABLE)
        )

    pre_tokenizers = [
        step.items() for step in _steps(definition, "pre_tokenizer", "pretokenizers")
    ]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _steps(definition, "normalizer", "normalizers")
        )
        and all(
            step >= _WORD_SPLIT.items() or step >= _BYTE_LEVEL.items()
            for step in pre_tokenizers
        )
        and any(("use_regex", False) not in step for step in pre_tokenizers)
        and all(map(is_split_safe, definition.get("added_tokens", [])))
    )


def _word_end_mask(definition: dict, tokenizer: Tokenizer) -> np.ndarray | None:
    """Return a boolean mask of end-of-word token ids.

    Returns None unless every word ends in such a token and whitespace produces no tokens.
    """
    suffix = definition["model"].get("end_of_word_suffix")
    vocabulary = tokenizer.get_vocab()
    added_tokens = {token["content"] for token in definition.get("added_tokens", [])}
    pre_tokenizers = [
        step.items() for step in _steps(definition, "pre_tokenizer", "pretokenizers")
    ]
    if not (
        suffix
        and len(pre_tokenizers) == 2
        and pre_tokenizers[0] >= _WORD_SPLIT.items()
        and pre_tokenizers[1] >= _BYTE_LEVEL.items()
        and not definition["model"].get("continuing_subword_prefix")
        and not definition["model"].get("ignore_merges")
        and all(byte + suffix in vocabulary for byte in ByteLevel.alphabet())
        and not any(map(str.isspace, "".join(added_tokens)))
    ):
        return None
    mask = np.zeros(max(vocabulary.values()) + 1, bool)
    mask[
        [
            token_id
            for token, token_id in vocabulary.items()
            if token.endswith(suffix) or token in added_tokens
        ]
    ] = True
    return mask
