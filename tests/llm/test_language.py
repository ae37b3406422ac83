from collections import Counter

import pytest

from rowferry.llm import language
from rowferry.llm.language import (
    PROFILE_SIZE,
    drop_undetermined,
    identify_language,
    learn_profiles,
)
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import EDGE_CASE_ROWS, documents, collect_row_counts

LABELLED = [
    (
        "en",
        "The quick brown fox jumps over the lazy dog, and then it sleeps in the shade.",
    ),
    ("en", "Nothing that they thought of was worth the trouble."),
    ("de", "Über den Dächern der Stadt schließt sich die Nacht, und niemand schläft."),
    ("ru", "Съешь ещё этих мягких французских булок, да выпей же чаю."),
    ("zz", "Съешь ещё этих мягких французских булок, да выпей же чаю."),
    ("digits", "12 34"),
    ("en", None),
    (None, "no label"),
]


def build_ngram_profile(text):
    counts = Counter()
    for word in "".join(
        c.lower()[0] if c.isalpha() else " " for c in text or ""
    ).split():
        padded = f" {word} "
        counts.update(word)
        counts.update(
            padded[n : n + k] for k in (2, 3) for n in range(len(padded) - k + 1)
        )
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[
        :PROFILE_SIZE
    ]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(create_small_df(spark, LABELLED, "lang string, text string"))


def test_profiles_match_brute_force(profiles):
    assert profiles == {
        name: build_ngram_profile(
            " ".join(text or "" for lang, text in LABELLED if lang == name)
        )
        for name in ("de", "en", "ru", "zz")
    }


def test_predictions_match_brute_force_and_break_ties_alphabetically(spark, profiles):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "the other thing"),
        (2, "DIE NÄCHTE"),
        (3, "ещё чаю"),
        (4, "語"),
    ]
    actual = identify_language(documents(spark, rows), profiles).collect()
    assert len(actual) == len(rows)
    for row in actual:
        ngrams = build_ngram_profile(row.text)
        distance, best_lang = min(
            (
                sum(
                    abs(p.index(g) - n) if g in p else PROFILE_SIZE
                    for n, g in enumerate(ngrams)
                ),
                name,
            )
            for name, p in profiles.items()
        )
        expected = (
            (best_lang, 1 - distance / (PROFILE_SIZE * len(ngrams)))
            if ngrams
            else ("und", 0)
        )
        assert (row.lang_pred, row.score) == expected
    predicted = {row.doc_id: row.lang_pred for row in actual}
    assert [predicted[n] for n in (1, 2, 3)] == ["en", "de", "ru"]


def test_ngram_counts_are_independent_of_slice_size(monkeypatch):
    expected = [array.tolist() for array in language._count_ngrams(LABELLED[0][1])]
    monkeypatch.setattr(language, "_SLICE_CHARACTERS", 7)
    assert [
        array.tolist() for array in language._count_ngrams(LABELLED[0][1])
    ] == expected


def test_drops_only_non_alphabetic_and_unknown_language_texts(spark, profiles):
    docs_df = documents(
        spark, [(1, "the other thing"), (2, "語 言"), (3, "12"), (4, None)]
    )
    filtered_df = drop_undetermined(docs_df, profiles, least_score=0.1)
    assert filtered_df.columns == docs_df.columns and collect_row_counts(
        filtered_df, "doc_id", "score"
    ) == {(1, "score"): 1}
    assert collect_row_counts(drop_undetermined(docs_df, {}), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }
