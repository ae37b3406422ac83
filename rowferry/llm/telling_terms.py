"""Term extraction and G-test feature selection for toxicity classification.

Terms are a text's words and their prefixes of three to eight letters, which approximate stems in
any language. Examples are rows with ``text``, a ``toxic`` label of 0 or 1, and a ``fold``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    from_list_array,
    mix64,
    offsets_to_parent_indices,
    run_start_mask,
)
from rowferry.llm.runtime import annotate, flat_map
from rowferry.llm.text import Spans, find_letter_words

NUM_FOLDS = 5

# A sparse document-term matrix in CSR form: term ids, counts and row offsets.
TermCounts = tuple[np.ndarray, np.ndarray, np.ndarray]

_PREFIX_LENGTHS = range(3, 9)

# Minimum G statistic for a term to be significantly associated with the label (p < 0.01).
_MIN_G_STATISTIC = 6.63

# Minimum effect size: a term must also reach this odds ratio, regardless of significance.
_MIN_ODDS_RATIO = 4

# A term's presence score saturates at about one occurrence per this many words.
_DENSE_WORDS = 100

# Fraction of a toxic example's weight explained by a selected term that no non-toxic example has.
_EXPLAINED_SHARE = 0.3


def find_candidate_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return the hashes of terms associated with the label, overall or with one fold held out."""
    cell = (2 * F.col("fold") + F.col("toxic")).alias("cell")
    totals = np.zeros(2 * NUM_FOLDS)
    for cell_id, count in examples.groupBy(cell).count().collect():
        totals[cell_id] = count

    def count_doc_freqs(texts: pa.Array, cells: pa.Array):
        rows, hashes = map(
            np.concatenate,
            zip(*_iter_term_hashes(find_letter_words(texts)), strict=True),
        )
        terms = pa.array(hashes).dictionary_encode()
        term_doc_pairs = np.sort(terms.indices.to_numpy().astype(np.int64) << 32 | rows)
        term_doc_pairs = term_doc_pairs[run_start_mask(term_doc_pairs)]
        bins = (term_doc_pairs >> 32) * len(totals) + cells.to_numpy()[
            term_doc_pairs & 0xFFFFFFFF
        ]
        counts = np.bincount(bins, minlength=len(terms.dictionary) * len(totals))
        return terms.dictionary, *counts.reshape(-1, len(totals)).T

    def score_terms(cell_counts: pa.Array):
        doc_freqs = _leave_one_fold_out_counts(
            from_list_array(cell_counts)[0].reshape(-1, NUM_FOLDS, 2)
        )
        class_sizes = _leave_one_fold_out_counts(totals.reshape(1, NUM_FOLDS, 2))
        return (_g_statistic(*doc_freqs.T, *class_sizes.T).max(axis=0),)

    cell_cols = [f"cell_{cell_id}" for cell_id in range(len(totals))]
    schema = ", ".join(f"{name} long" for name in ("term", *cell_cols))
    partial_counts = flat_map(examples.select("text", cell), count_doc_freqs, schema)
    terms = partial_counts.groupBy("term").agg(
        F.array(*map(F.sum, cell_cols)).alias("tallies")
    )
    scored_df = annotate(terms, score_terms, "strength double", "tallies")
    ranked_df = scored_df.where(F.col("strength") >= _MIN_G_STATISTIC).orderBy(
        F.desc("strength"), "term"
    )
    return ranked_df.limit(max_terms).select("term").toArrow()["term"].combine_chunks()


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> TermCounts:
    """Count vocabulary terms per text. Term id ``len(vocabulary)`` holds the total word count."""
    words = find_letter_words(texts)
    doc_term_pairs = [
        np.repeat(np.arange(len(texts)) << 32 | len(vocabulary), words.counts)
    ]
    for rows, hashes in _iter_term_hashes(words):
        term_ids = pc.index_in(hashes, vocabulary).fill_null(-1).to_numpy()
        doc_term_pairs.append(rows[term_ids >= 0] << 32 | term_ids[term_ids >= 0])
    pairs, counts = np.unique(np.concatenate(doc_term_pairs), return_counts=True)
    return (
        pairs & 0xFFFFFFFF,
        counts,
        np.searchsorted(pairs >> 32, np.arange(len(texts) + 1)),
    )


def select_terms(
    term_counts: TermCounts, labels: np.ndarray, num_candidates: int
) -> np.ndarray:
    """Greedily select candidate terms from their counts in labelled texts, returning a mask.

    A term counts as only partially present if it is a tiny fraction of the text. Each iteration
    selects the highest-scoring term and downweights the toxic examples it explains, so a rare word
    is not selected merely because it co-occurs with insults.
    """
    terms, counts, offsets = term_counts
    rows = offsets_to_parent_indices(offsets)
    is_term = terms < num_candidates
    word_counts = np.bincount(rows[~is_term], counts[~is_term], len(labels))
    presence = (
        np.minimum(_DENSE_WORDS * counts / (word_counts[rows] + _DENSE_WORDS), 1)
        * is_term
    )

    is_toxic = labels[rows] == 1
    num_features = num_candidates + 1
    nontoxic = np.bincount(terms[~is_toxic], presence[~is_toxic], num_features)
    rows = rows[is_toxic]
    terms = terms[is_toxic].astype(np.intp)
    presence = presence[is_toxic]
    weights = labels.astype(float)
    selected = np.zeros(num_features, bool)
    while True:
        toxic = np.bincount(terms, weights[rows] * presence, num_features)
        scores = (
            _g_statistic(nontoxic, toxic, np.sum(labels == 0), weights.sum())
            * ~selected
        )
        if scores[best := scores.argmax()] < _MIN_G_STATISTIC:
            return selected
        selected[best], is_best = True, terms == best
        purity = presence[is_best].sum() / (presence[is_best].sum() + nontoxic[best])
        weights[rows[is_best]] *= 1 - _EXPLAINED_SHARE * purity * presence[is_best]


def _iter_term_hashes(words: Spans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row indices and hashes for all words, then for their proper prefixes of each length."""
    rows = offsets_to_parent_indices(words.offsets)
    yield rows, words.hashes().view(np.int64)

    letters = np.frombuffer(words.data, "<u4")
    prefix_hashes = np.zeros(len(words), np.uint64)
    starts = words.starts // 4
    lengths = words.lengths // 4
    for prefix_length in range(1, _PREFIX_LENGTHS.stop):
        active = np.flatnonzero(lengths > prefix_length)
        rows = rows[active]
        starts = starts[active]
        lengths = lengths[active]
        prefix_hashes = mix64(
            prefix_hashes[active] + letters[starts + prefix_length - 1]
        )
        if prefix_length in _PREFIX_LENGTHS:
            yield rows, prefix_hashes.view(np.int64)


def _leave_one_fold_out_counts(counts: np.ndarray) -> np.ndarray:
    """Sum (term, fold, label) counts with each fold held out in turn, then over all folds."""
    return counts.sum(axis=1, keepdims=True) - np.pad(counts, [(0, 0), (0, 1), (0, 0)])


def _g_statistic(nontoxic, toxic, nontoxic_total, toxic_total) -> np.ndarray:
    """Compute each term's G statistic from per-class counts, or 0 if its odds ratio is too low."""

    def entropy(*counts):
        return -sum(
            n * np.log(np.maximum(n, 1e-9) / np.maximum(sum(counts), 1e-9))
            for n in counts
        )

    other_nontoxic = nontoxic_total - nontoxic
    other_toxic = toxic_total - toxic
    conditional_entropy = entropy(nontoxic, toxic) + entropy(
        other_nontoxic, other_toxic
    )
    meets_odds_ratio = (
        toxic * other_nontoxic >= _MIN_ODDS_RATIO * nontoxic * other_toxic
    )
    return np.where(
        meets_odds_ratio,
        2 * (entropy(nontoxic_total, toxic_total) - conditional_entropy),
        0,
    )
