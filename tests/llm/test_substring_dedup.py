from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowferry.llm.arrays import lengths_to_offsets
from rowferry.llm.fm_index import FmIndex
from rowferry.llm.substring_dedup import remove_duplicate_spans
from tests.llm.helpers import EDGE_CASE_ROWS, altered, documents, generate_text

SEQUENCES = st.lists(st.lists(st.integers(0, 5), max_size=14), min_size=1, max_size=5)


def flatten_sequences(sequences):
    return np.array(sum(sequences, []), np.int32), lengths_to_offsets(
        [len(s) for s in sequences]
    )


@settings(deadline=None, max_examples=150, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(1, 3))
def test_matching_statistics_equal_brute_force(indexed, unindexed, min_count):
    counts = Counter(
        tuple(s[i:j])
        for s in indexed
        for i in range(len(s))
        for j in range(i + 1, len(s) + 1)
    )
    expected = [
        sum(counts[tuple(s[i:j])] >= min_count for j in range(i + 1, len(s) + 1))
        for s in indexed + unindexed
        for i in range(len(s))
    ]
    actual = FmIndex(*flatten_sequences(indexed)).matching_statistics(
        *flatten_sequences(indexed + unindexed), min_count
    )
    assert actual.tolist() == expected


def make_corpus():
    """Build a corpus with near-window-length and frequent passages, near-duplicates and repeats."""
    texts = [
        f"{generate_text(n, n % 7)} {generate_text(500 + n % 4, 33 + n % 4)} {generate_text(-n, 9)}"
        for n in range(8)
    ]
    texts += [
        f"{generate_text(20 + n, 12)}\n{generate_text(600, 70)}  {generate_text(70 + n, 5)}"
        for n in range(40)
    ]
    texts += [altered(generate_text(700, 300), seed, 3) for seed in range(4)]
    texts += [
        "la " * 35,
        "lo " * 36,
        "ab cd ef " * 150,
        generate_text(800, 400, vocabulary=2),
    ]
    texts += [
        f"{generate_text(900, 40)} between {generate_text(900, 40)}",
        generate_text(900, 40).upper(),
    ]
    texts += [generate_text(901, 36), generate_text(901, 36).replace(" ", "\t\r\n")]
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


@pytest.mark.parametrize("window", [35, 4])
def test_removed_words_match_brute_force_with_skewed_anchors_and_small_shards(
    spark, window
):
    rows = make_corpus()
    doc_words = [tuple((text or "").encode().split()) for _, text in rows]
    doc_ngrams = [
        [words[n : n + window] for n in range(len(words) - window + 1)]
        for words in doc_words
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    expected = Counter()
    for (doc_id, _), words, ngrams in zip(rows, doc_words, doc_ngrams, strict=True):
        starts = [n for n, ngram in enumerate(ngrams) if counts[ngram] > 1]
        removed_positions = {n + offset for n in starts for offset in range(window)}
        remaining_words = tuple(
            word for n, word in enumerate(words) if n not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), remaining_words] += 1

    actual = remove_duplicate_spans(
        documents(spark, rows), window=window, shard_words=2000
    ).collect()
    assert expected == Counter(
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            tuple((row.text or "").encode().split()),
        )
        for row in actual
    )
    for row in actual:
        assert row.n_removed == sum(end - start for start, end in row.removed)
        assert row.n_removed or (row.doc_id, row.text) in rows
        assert (row.key, row.spans) == ("key", "spans")
