"""Single-pass, shuffle-free encoding and decoding with a SentencePiece model.

The ``sentencepiece`` package is used only to load the model and normalize text. Text is split into
segments at character boundaries that no piece can span, and segments missing from the worker's
cache are encoded with :class:`StreamingViterbi`. For a model with byte fallback and no user-defined
symbols, the ids match the package's. Without byte fallback, each unknown character maps to one
unknown id.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from rowferry.llm.arrays import lengths_to_offsets, to_list_array
from rowferry.llm.runtime import annotate, valid_text
from rowferry.llm.text import text_bytes
from rowferry.llm.tokenizing import (
    SegmentCache,
    find_split_points,
    split_segments,
    broadcast_vocabulary,
)
from rowferry.llm.viterbi import MergeRule, StreamingViterbi, UnigramRule

_SPACE_SYMBOL = "▁"

# A lone surrogate never occurs in a text or a piece, so it can safely terminate each segment.
_SEPARATOR = "\ud800"

# Maps the surrogates produced by the "surrogateescape" error handler to one U+FFFD per byte.
_INVALID_BYTE_REPLACEMENTS = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")


def encode_pieces(
    docs: DataFrame, model_path: str, *, verify: bool = False
) -> DataFrame:
    """Tokenize each row's full text into an ``ids`` column. Null or empty text yields no ids.

    With ``verify``, also add ``round_trips``: whether decoding reproduces the text. It is false if
    normalization changes the text, or for U+2581, which the model cannot distinguish from a space.
    """
    proto = broadcast_vocabulary(docs.sparkSession, model_path)

    def kernel(texts: pa.Array):
        model = load_model(proto.value)
        ids = model.encode(texts)
        return (ids, pc.equal(model.decode(ids), texts)) if verify else (ids,)

    schema = "ids array<int>, round_trips boolean" if verify else "ids array<int>"
    return annotate(docs, kernel, schema, valid_text())


def decode_pieces(df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column. A null array decodes to an empty string.

    Control ids produce no output. Null or out-of-range ids are treated as the unknown id, and each
    invalid UTF-8 byte becomes U+FFFD.
    """
    proto = broadcast_vocabulary(df.sparkSession, model_path)

    def kernel(ids: pa.Array):
        return (load_model(proto.value).decode(ids),)

    return annotate(df, kernel, "text string", F.col("ids"))


class SentencePieceModel:
    def __init__(self, proto: bytes):
        self._model = model = SentencePieceProcessor(model_proto=proto)
        self._adds_space = model.normalize("a").startswith(_SPACE_SYMBOL)
        self._ids: dict[str, int] = {}
        self._byte_ids: dict[int, int] = {}
        decoded_pieces = []
        for token_id in range(model.get_piece_size()):
            piece = model.id_to_piece(token_id).replace(_SPACE_SYMBOL, " ")
            if model.is_byte(token_id):
                self._byte_ids[byte := int(piece[1:-1], 16)] = token_id
                decoded_pieces.append(bytes([byte]))
            elif model.is_control(token_id) or model.is_unknown(token_id):
                decoded_pieces.append(model.decode([token_id]).encode())
            else:
                decoded_pieces.append(piece.encode())
                if not model.is_unused(token_id):
                    self._ids[piece] = token_id
        self._spellings = pa.array(decoded_pieces, pa.binary())
        self._is_silent = np.array([not decoded for decoded in decoded_pieces])
        self._spaced = {
            token_id for piece, token_id in self._ids.items() if piece[0] == " "
        }

        # BPE scores are integer ranks, whereas unigram scores are log probabilities.
        scores = {
            piece: model.get_score(token_id) for piece, token_id in self._ids.items()
        }
        rule_cls = (
            MergeRule if all(map(float.is_integer, scores.values())) else UnigramRule
        )
        self._viterbi = StreamingViterbi(scores, rule_cls(scores))
        self._cache = SegmentCache(self._encode_stretches)

        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for byte_pair in {
            pair for piece in scores for pair in pairwise(piece.encode())
        }:
            self._cuts[byte_pair] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        normalized = map(self._model.normalize, texts.to_pylist())
        unescaped = pa.array(
            [text.replace(_SPACE_SYMBOL, " ") for text in normalized], pa.string()
        )
        data, offsets = text_bytes(unescaped)
        return to_list_array(
            *self._cache.ids(
                split_segments(data, offsets, find_split_points(data, self._cuts))
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._spellings)), ids, self._model.unk_id()
        )
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())

        # A control id produces no output, but the bytes on either side are decoded separately.
        bounds = np.union1d(offsets, np.flatnonzero(self._is_silent[ids]))
        parts = pc.binary_join(
            to_list_array(self._spellings.take(ids), bounds), b""
        ).to_pylist()
        texts = []
        for start, end in pairwise(np.searchsorted(bounds, offsets).tolist()):
            token_ids, text = ids[bounds[start] : bounds[end]], "".join(
                map(_decode_utf8, parts[start:end])
            )
            first_id = next(
                (token_id for token_id in token_ids if not self._is_silent[token_id]),
                None,
            )
            texts.append(
                text[1:] if self._adds_space and first_id in self._spaced else text
            )
        return pa.array(texts, pa.string())

    def _encode_stretches(self, segments: pa.Array) -> pa.Array:
        piece_to_id, encoded, ids = self._ids, [], []
        for piece in self._viterbi.split(_SEPARATOR.join([*segments.to_pylist(), ""])):
            if piece in piece_to_id:
                ids.append(piece_to_id[piece])
            elif piece == _SEPARATOR:
                encoded.append(ids)
                ids = []
            elif self._byte_ids:
                ids += [self._byte_ids[byte] for byte in piece.encode()]
            else:
                ids.append(self._model.unk_id())
        return pa.array(encoded, pa.list_(pa.int32()))


@lru_cache(maxsize=1)
def load_model(proto: bytes) -> SentencePieceModel:
    """Load and cache one model per Python worker, so its segment cache is reused across tasks."""
    return SentencePieceModel(proto)


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return raw.decode(errors="surrogateescape").translate(
            _INVALID_BYTE_REPLACEMENTS
        )
