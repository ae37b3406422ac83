"""Language identification by rank-order profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent letter n-grams of a text or a language, most frequent first. Each
document is assigned the language whose profile has the smallest out-of-place distance to its own.
N-grams are one to three lowercase characters, with word separators normalized to a space.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowferry.llm.arrays import find_sorted
from rowferry.llm.runtime import (
    Kernel,
    annotate,
    flat_map,
    unique_column_name,
    valid_text,
)
from rowferry.llm.text import normalize_letters

UNDETERMINED = "und"
PROFILE_SIZE = 400

# The rank table for this many languages takes 100 MB if they share no n-grams.
MOST_LANGUAGES = 350

# Each n-gram is encoded as one integer, using this many bits per code point.
_CODE_BITS = 21
_SPACE = ord(" ")
_SLICE_CHARACTERS = 1 << 18


def learn_profiles(docs: DataFrame) -> dict[str, list[str]]:
    """Return the most frequent n-grams for each non-null ``lang``.

    Duplicate rows are counted each time. Frequency ties are broken by length, then by code point.
    Languages whose texts contain no letters are omitted.
    """
    lang = F.col("lang").cast("string")
    labelled = docs.where(lang.isNotNull()).select(valid_text(), lang)
    counts = flat_map(
        labelled, _count_by_language, "lang string, gram long, count long"
    )
    rank_window = Window.partitionBy("lang").orderBy(F.desc("count"), "gram")
    profiles = (
        counts.groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("rank", F.row_number().over(rank_window))
        .where(F.col("rank") <= PROFILE_SIZE)
        .groupBy("lang")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "gram")))["gram"])
        .orderBy("lang")
        .take(MOST_LANGUAGES + 1)
    )
    if len(profiles) > MOST_LANGUAGES:
        raise ValueError(f"lang has more than {MOST_LANGUAGES} values")
    return {
        language: [_decode_ngram(ngram) for ngram in ngrams]
        for language, ngrams in profiles
    }


def identify_language(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], *, least_score: float = 0.0
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, computed from each row's full text alone.

    The score is 1 if every n-gram has the same rank as in the language profile, and 0 if none
    appears in it. Ties go to the language that sorts first. ``lang_pred`` is ``und`` if the score is
    below ``least_score``. It is also ``und``, with a score of 0, if the text is null or has no
    letters, or if ``profiles`` is empty.
    """
    kernel = _make_language_kernel(docs.sparkSession, profiles, least_score)
    return annotate(docs, kernel, "lang_pred string, score double", valid_text())


def drop_undetermined(
    docs: DataFrame, profiles: Mapping[str, Sequence[str]], *, least_score: float = 0.0
) -> DataFrame:
    """Drop rows of undetermined language. Without profiles, drop only rows with no letters."""
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    lang_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    kernel = _make_language_kernel(docs.sparkSession, profiles, least_score)
    predictions = annotate(
        docs, kernel, f"{lang_col} string, {score_col} double", valid_text()
    )
    return predictions.where(F.col(lang_col) != UNDETERMINED).drop(lang_col, score_col)


def _make_language_kernel(
    spark: SparkSession, profiles: Mapping[str, Sequence[str]], least_score: float
) -> Kernel:
    broadcast_ranks = spark.sparkContext.broadcast(_RankTable(profiles))

    def predict_languages(texts: pa.Array):
        predictions = [
            broadcast_ranks.value.closest(text) for text in texts.to_pylist()
        ]
        languages = [
            lang if score >= least_score else UNDETERMINED
            for lang, score in predictions
        ]
        return languages, [score for _, score in predictions]

    return predict_languages


class _RankTable:
    """Lookup table of n-gram ranks per language (-1 if absent). Unknown n-grams use the last row."""

    def __init__(self, profiles: Mapping[str, Sequence[str]]):
        self.languages = sorted(profiles)
        encoded = [
            [_number(ngram) for ngram in profiles[lang]] for lang in self.languages
        ]
        self.grams = np.array(
            sorted({ngram for ngrams in encoded for ngram in ngrams}), np.int64
        )
        self.ranks = np.full((len(self.grams) + 1, len(encoded)), -1, np.int16)
        for column, ngrams in enumerate(encoded):
            self.ranks[np.searchsorted(self.grams, ngrams), column] = np.arange(
                len(ngrams)
            )

    def closest(self, text: str) -> tuple[str, float]:
        ngrams, counts = _count_ngrams(text)
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        profile = ngrams[np.argsort(-counts, kind="stable")[:PROFILE_SIZE]]
        lang_ranks = self.ranks[find_sorted(self.grams, profile)]
        rank_diffs = np.minimum(
            np.abs(lang_ranks - np.arange(len(profile))[:, None]), PROFILE_SIZE
        )
        distances = np.where(lang_ranks < 0, PROFILE_SIZE, rank_diffs).sum(axis=0)
        best = distances.argmin()
        return self.languages[best], 1 - distances[best] / (PROFILE_SIZE * len(profile))


def _count_by_language(texts: pa.Array, languages: pa.Array):
    by_lang = defaultdict(list)
    for text, language in zip(texts.to_pylist(), languages.to_pylist(), strict=True):
        by_lang[language].append(text)
    ngrams, counts = zip(
        *(_count_ngrams(" ".join(docs)) for docs in by_lang.values()), strict=True
    )
    lang_ids = np.repeat(
        np.arange(len(by_lang)), [len(lang_ngrams) for lang_ngrams in ngrams]
    )
    return (
        pa.array(list(by_lang)).take(lang_ids),
        np.concatenate(ngrams),
        np.concatenate(counts),
    )


def _count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's sorted distinct n-grams and their counts, processing long texts in slices."""
    padded = f"  {text} "
    starts = range(0, len(padded) - 2, _SLICE_CHARACTERS)
    parts = (
        _count_slice_ngrams(padded[start : start + _SLICE_CHARACTERS + 2])
        for start in starts
    )
    ngrams, counts = next(parts)
    for slice_ngrams, slice_counts in parts:
        ngrams, inverse = np.unique(
            np.concatenate([ngrams, slice_ngrams]), return_inverse=True
        )
        counts = np.bincount(inverse, np.concatenate([counts, slice_counts])).astype(
            np.int64
        )
    return ngrams, counts


def _count_slice_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Count the n-grams that end after the first two characters and do not span multiple words."""
    code_points = normalize_letters(text).astype(np.int64)
    is_letter = code_points != _SPACE
    unigrams = code_points[2:]
    bigrams = code_points[1:-1] << _CODE_BITS | unigrams
    trigrams = code_points[:-2] << 2 * _CODE_BITS | bigrams
    last, middle = is_letter[2:], is_letter[1:-1]
    ngrams = np.concatenate([unigrams[last], bigrams[last | middle], trigrams[middle]])
    return np.unique(ngrams, return_counts=True)


def _number(ngram: str) -> int:
    return sum(ord(char) << _CODE_BITS * i for i, char in enumerate(reversed(ngram)))


def _decode_ngram(ngram: int) -> str:
    prefix, code_point = divmod(ngram, 1 << _CODE_BITS)
    return (_decode_ngram(prefix) if prefix else "") + chr(code_point)
