import json
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowferry.llm import token_counts
from rowferry.llm.token_counts import (
    CountTree,
    apply_edits,
    attach_edits,
    build_count_trees,
)
from rowferry.llm.tokenizing import CachedTokenizer, SegmentCache, tokenizer_path
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    EDGE_CASE_CHARS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
)

BYTE_LEVEL = tokenizer_path("byte_bpe_50k.json")
WORD_END = tokenizer_path("word_bpe_49k.json")


@cache
def tokenizers_of(path):
    return CachedTokenizer(Path(path).read_bytes()), Tokenizer.from_file(path)


def assert_same_ids(cached_tokenizer, reference_tokenizer, texts):
    ids, offsets = cached_tokenizer.encode(pa.array(texts, pa.string()))
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [
        token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])
    ] == expected


def count(text):
    return len(tokenizers_of(BYTE_LEVEL)[1].encode(text, add_special_tokens=False))


@pytest.mark.parametrize("path", [BYTE_LEVEL, WORD_END])
@settings(deadline=None, max_examples=200, database=None)
@given(st.lists(EDGE_CASE_TEXTS, min_size=1, max_size=4))
def test_cached_segment_ids_match_full_text_encoding(path, texts):
    assert_same_ids(*tokenizers_of(path), texts)


def test_undersized_cache_does_not_change_ids(monkeypatch):
    monkeypatch.setattr(SegmentCache, "_SLOT_BITS", 4)
    monkeypatch.setattr(SegmentCache, "_POOL_IDS", 300)
    cached_tokenizer = CachedTokenizer(Path(WORD_END).read_bytes())
    for seed in range(30):
        assert_same_ids(
            cached_tokenizer,
            tokenizers_of(WORD_END)[1],
            [generate_text(seed, 7 * seed, 40)],
        )


def test_unsupported_pre_tokenizer_falls_back_to_full_text_encoding():
    definition = json.loads(Path(BYTE_LEVEL).read_text())
    definition["pre_tokenizer"]["add_prefix_space"] = True
    definition_json = json.dumps(definition)
    assert_same_ids(
        CachedTokenizer(definition_json.encode()),
        Tokenizer.from_str(definition_json),
        ["a, b.\nc", ""],
    )


def test_counts_stay_exact_after_repeated_edits_at_leaf_boundaries(monkeypatch):
    monkeypatch.setattr(token_counts, "_LEAF_SEGMENTS", 1)
    rng, (tokenizer, _) = Random(0), tokenizers_of(BYTE_LEVEL)
    text, tree = "", CountTree.over(np.zeros((0, 2)))
    for _ in range(600):
        bounds = sorted(rng.sample(range(len(text) + 4), 4))
        edits = [
            {
                "start": start,
                "length": min(end - start, rng.choice([0, 1, 1, 3, 500])),
                "replacement": "".join(
                    rng.choices(EDGE_CASE_CHARS, k=rng.choice([0, 1, 1, 2, 20]))
                ),
            }
            for start, end in (bounds[2:], bounds[:2])
        ]
        expected = text
        for start, length, replacement in map(dict.values, edits):
            start, end = min(start, len(text)), min(start + length, len(text))
            expected = expected[:start] + replacement + expected[end:]
        [text], _ = token_counts.edit_texts(tokenizer, [text], [tree], [edits])
        assert text == expected and tree.sums[1].tolist() == [len(text), count(text)]


def test_edits_to_edge_case_rows_reencode_only_nearby_text(spark):
    edits = [
        (-6, 1000, 3, "new"),
        (-1, 5, 5, "first"),
        (-8, 0, None, "A "),
        (None, 0, 1, "lost"),
    ]
    edits += [(-4, -2, 4, None), (-4, 1, 3, "x"), (-4, None, 1, "lost")]
    edits_df = create_small_df(
        spark, edits, "doc_id bigint, start int, length int, replacement string"
    )
    counts_df = build_count_trees(documents(spark, EDGE_CASE_ROWS), BYTE_LEVEL)
    counts_df = counts_df.selectExpr(
        "*", "coalesce(text, '') AS old", "n_tokens AS old_tokens"
    )

    rows = apply_edits(attach_edits(counts_df, edits_df), BYTE_LEVEL).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    for row in rows:
        old_text = row.old
        expected_texts = {
            -6: f"{old_text[:1000]}new{old_text[1003:]}",
            -1: "first",
            -8: f"A {old_text}",
            -4: "x4 !?",
        }
        assert row.text == expected_texts.get(row.doc_id, old_text)
        assert (row.old_tokens, row.n_tokens) == (count(old_text), count(row.text))
        assert row.reencoded_chars < 1000 and bool(row.reencoded_chars) == (
            row.doc_id in expected_texts
        )
