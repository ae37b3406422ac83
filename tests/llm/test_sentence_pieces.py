from functools import cache
from itertools import cycle, islice
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from rowferry.llm.queries import SENTENCEPIECE_MODEL
from rowferry.llm.sentence_pieces import decode_pieces, encode_pieces, load_model
from rowferry.llm.tokenizing import tokenizer_path
from rowferry.llm.viterbi import StreamingViterbi, UnigramRule
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import EDGE_CASE_ROWS, EDGE_CASE_TEXTS, documents

MODEL_PATH = tokenizer_path(SENTENCEPIECE_MODEL)
MODEL_PROTO = Path(MODEL_PATH).read_bytes()
REFERENCE_PROCESSOR = SentencePieceProcessor(model_proto=MODEL_PROTO)

SCORES = {
    "a": -3.0,
    "b": -2.5,
    "ab": -4.25,
    "ba": -3.5,
    "aab": -4.5,
    "abab": -6.75,
    "bbb": -5.25,
}
UNIGRAM = StreamingViterbi(SCORES, UnigramRule(SCORES))


@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_encode_matches_sentencepiece(texts):
    assert load_model(MODEL_PROTO).encode(
        pa.array(texts)
    ).to_pylist() == REFERENCE_PROCESSOR.encode(texts)


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.integers(0, 300) | st.sampled_from([0, 1, 2, 28705, 31999]), max_size=8)
)
def test_decode_matches_sentencepiece(ids):
    decoded = load_model(MODEL_PROTO).decode(pa.array([ids], pa.list_(pa.int32())))
    assert decoded.to_pylist() == [REFERENCE_PROCESSOR.decode(ids) if ids else ""]


def test_decode_does_not_merge_bytes_across_control_ids():
    # Synthetic malformed sequences: the two UTF-8 bytes of "é" mixed with control IDs.
    lead_id, trail_id, word_id = REFERENCE_PROCESSOR.piece_to_id(
        ["<0xC3>", "<0xA9>", "▁the"]
    )
    rows = [
        [],
        [lead_id, 1, trail_id],
        [],
        [1, lead_id, trail_id, 2],
        [1, word_id, lead_id, 2, 2, trail_id, word_id],
        [],
    ]
    decoded = load_model(MODEL_PROTO).decode(pa.array(rows, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [
        "",
        "\ufffd\ufffd",
        "",
        "é",
        "the\ufffd\ufffd the",
        "",
    ]


@settings(deadline=None, database=None)
@given(st.text("ab?", max_size=60))
def test_unigram_segmentation_is_optimal(text):
    @cache
    def best_score(suffix):
        if not suffix or suffix[0] == "?":
            return best_score(suffix[1:]) if suffix else 0
        return max(
            s + best_score(suffix[len(p) :])
            for p, s in SCORES.items()
            if suffix.startswith(p)
        )

    pieces = list(UNIGRAM.split(text))
    assert "".join(pieces) == text and sum(
        SCORES.get(p, 0) for p in pieces
    ) == best_score(text)


def test_infinite_stream_is_segmented_with_bounded_lookahead():
    consumed_chars, emitted_length = [], 0
    stream = (consumed_chars.append(char) or char for char in cycle("aabbbabaab"))
    for piece in islice(UNIGRAM.split(stream), 1000):
        emitted_length += len(piece)
        assert len(consumed_chars) - emitted_length <= 4 * UNIGRAM.longest


def test_edge_case_rows_round_trip(spark):
    encoded_df = encode_pieces(
        documents(spark, EDGE_CASE_ROWS), MODEL_PATH, verify=True
    )
    rows = decode_pieces(
        encoded_df.withColumnRenamed("text", "original"), MODEL_PATH
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        assert row.round_trips and row.text == (row.original or "")
        assert row.ids == REFERENCE_PROCESSOR.encode(row.text)


def test_decodes_null_and_unknown_ids(spark):
    ids_df = create_small_df(
        spark, [(None,), ([None, -1, 10**6],)], "ids array<bigint>"
    )
    assert [row.text for row in decode_pieces(ids_df, MODEL_PATH).collect()] == [
        "",
        " ⁇ " * 3,
    ]
