"""Toxicity scoring with a k-nearest-neighbours classifier.

Abuse is often only a few words in a long text, so cosine similarity over all terms would measure
topic instead. Each vector therefore has one component per discriminative term, selected from the
labelled examples, and one for the total word count, so that the density of those terms matters. A
block-max index finds the exact nearest neighbours by cosine similarity of these TF-IDF vectors, and
their votes are weighted by inverse distance. Platt scaling converts the vote to a probability. It
is fitted on out-of-fold votes, with each fold held out of both the vocabulary and the index.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowferry.llm.arrays import (
    from_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_start_mask,
    to_list_array,
)
from rowferry.llm.block_max import BlockMaxIndex
from rowferry.llm.runtime import annotate, stage, valid_text
from rowferry.llm.telling_terms import (
    NUM_FOLDS,
    TermCounts,
    find_candidate_terms,
    count_terms,
    select_terms,
)
from rowferry.operators.joins import broadcast_if_small

# Fixed weight used in place of an IDF for the total word count component.
_ALL_WORDS_WEIGHT = 0.5

# A neighbour's weight is 1 / (cosine distance + _SMOOTHING), which stays finite for exact matches.
_SMOOTHING = 0.05

# Prior (intercept, slope) for Platt scaling, and the strength of the regularization towards it.
_PLATT_PRIOR = (-3.0, 6.0)
_PRIOR_STRENGTH = 0.05

_EVIDENCE_TYPE = "array<struct<doc_id long, toxic int, cosine double>>"


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    num_neighbours: int = 15,
    most_examples: int = 50_000,
    max_terms: int = 20_000,
    max_postings: int = 4_000_000,
) -> ToxicityModel:
    """Fit a toxicity model on the documents whose ``toxic`` value in ``labels`` is 0 or 1.

    The model stores a sample of them, selected by id hash, and uses up to ``max_terms`` terms. The
    sample is capped at ``most_examples`` documents and ``max_postings`` total postings, which by
    default keeps the model under 100 MB.

    Null ids and labels are ignored. Examples are deduplicated by id and by text, and are toxic if
    any duplicate is labelled toxic. With no examples, every score is the prior of 0.05.
    """
    examples = stage(_sample_examples(docs, labels, most_examples), "examples")
    vocabulary = find_candidate_terms(examples, max_terms)

    def kernel(texts: pa.Array):
        terms, counts, offsets = count_terms(texts, vocabulary)
        return to_list_array(terms, offsets), to_list_array(counts, offsets)

    term_counts = annotate(
        examples, kernel, "terms array<int>, counts array<int>", "text"
    )
    term_counts = stage(term_counts.drop("text"), "example-terms")
    table = _limit_by_postings(term_counts, max_postings).toArrow().sort_by("doc_id")

    folds = table["fold"].to_numpy()
    votes = np.zeros(len(table))
    for fold in range(NUM_FOLDS):
        classifier = KnnClassifier(
            table.filter(folds != fold), len(vocabulary), num_neighbours
        )
        votes[folds == fold] = classifier.poll(
            *_term_counts(table.filter(folds == fold))
        )[0]
    classifier = KnnClassifier(table, len(vocabulary), num_neighbours)
    return ToxicityModel(
        vocabulary, classifier, _fit_platt_scaling(votes, table["toxic"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that a row's full text is toxic, and its ``evidence``.

    The evidence lists the ``doc_id``, label and ``cosine`` of each neighbour, nearest first. A text
    with no discriminative terms, including a null or empty one, has no evidence and gets the
    calibrated baseline score for such texts. Rows are scored independently, regardless of id.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def kernel(texts: pa.Array):
        return broadcast_model.value.score(texts)

    return annotate(
        docs, kernel, f"score double, evidence {_EVIDENCE_TYPE}", valid_text()
    )


class KnnClassifier:
    """k-NN classifier over L2-normalized TF-IDF vectors with square-root term frequency."""

    def __init__(self, examples: pa.Table, vocab_size: int, num_neighbours: int):
        terms, counts, offsets = _term_counts(examples)
        labels = examples["toxic"].to_numpy()
        is_selected = select_terms((terms, counts, offsets), labels, vocab_size)
        doc_freqs = np.bincount(terms, minlength=vocab_size + 1)
        self._idf = is_selected * (1 + np.log((1 + len(examples)) / (1 + doc_freqs)))
        self._idf[vocab_size] = _ALL_WORDS_WEIGHT
        self._neighbours = num_neighbours

        # Cluster examples by their highest-weighted term to keep the block-max bounds tight.
        rows, terms, weights = self.weigh(terms, counts, offsets)
        top_terms = np.full(len(examples), vocab_size)
        by_weight = np.argsort(weights * (terms < vocab_size), kind="stable")
        top_terms[rows[by_weight]] = terms[by_weight]
        order = np.argsort(top_terms, kind="stable")
        self._index = BlockMaxIndex(np.argsort(order)[rows], terms, weights)
        self._ids = examples["doc_id"].to_numpy()[order]
        self._labels = labels[order]

    def weigh(self, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray):
        """Return the normalized TF-IDF vectors as sparse (row, term, weight) arrays."""
        is_selected = self._idf[terms] > 0
        rows = offsets_to_parent_indices(offsets)[is_selected]
        terms = terms[is_selected]
        weights = np.sqrt(counts[is_selected]) * self._idf[terms]
        return rows, terms, weights / np.sqrt(np.bincount(rows, weights**2))[rows]

    def poll(self, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray):
        """Return each text's distance-weighted vote in [0, 1] and its nearest neighbours.

        Missing neighbours count as non-toxic, with a cosine similarity of 0.
        """
        rows, terms, weights = self.weigh(terms, counts, offsets)
        neighbours = np.zeros((len(offsets) - 1, self._neighbours), np.int32)
        cosines = np.zeros(neighbours.shape)
        for start, end in pairwise([*np.flatnonzero(run_start_mask(rows)), len(rows)]):
            # Texts without discriminative terms share one vector, so ranking is meaningless.
            if end - start > 1:
                row, span = rows[start], slice(start, end)
                matches, similarities = self._index.nearest(
                    terms[span], weights[span], self._neighbours
                )
                neighbours[row, : len(matches)], cosines[row, : len(matches)] = (
                    matches,
                    similarities,
                )

        is_match = cosines > 0
        neighbour_labels = np.zeros(neighbours.shape)
        neighbour_labels[is_match] = labels = self._labels[neighbours[is_match]]
        votes = np.average(
            neighbour_labels, axis=1, weights=1 / (1 - cosines + _SMOOTHING)
        )
        columns = {
            "doc_id": self._ids[neighbours[is_match]],
            "toxic": labels,
            "cosine": cosines[is_match],
        }
        evidence = pa.record_batch(columns).to_struct_array()
        return votes, to_list_array(evidence, lengths_to_offsets(is_match.sum(axis=1)))


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: np.ndarray
    voters: KnnClassifier
    curve: np.ndarray

    def score(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        votes, evidence = self.voters.poll(*count_terms(texts, self.vocabulary))
        return _logistic(self.curve[0] + self.curve[1] * votes), evidence


def _sample_examples(
    docs: DataFrame, labels: DataFrame, most_examples: int
) -> DataFrame:
    sampled_labels = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(most_examples)
    )
    return (
        docs.select("doc_id", valid_text())
        .join(broadcast_if_small(sampled_labels, most_examples), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)))
    )


def _limit_by_postings(term_counts: DataFrame, max_postings: int) -> DataFrame:
    id_hash = F.xxhash64("doc_id")
    sizes = (
        term_counts.select(id_hash, F.size("terms"))
        .toDF("turn", "size")
        .toArrow()
        .sort_by("turn")
    )
    excluded_hashes = sizes["turn"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) > max_postings
    ]
    return (
        term_counts.where(id_hash < int(excluded_hashes[0]))
        if len(excluded_hashes)
        else term_counts
    )


def _term_counts(examples: pa.Table) -> TermCounts:
    terms, offsets = from_list_array(examples["terms"])
    return terms, from_list_array(examples["counts"])[0], offsets


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression of labels on votes (Platt scaling) using damped Newton steps."""
    features = np.column_stack([np.ones(len(votes)), votes])
    coefs = np.array(_PLATT_PRIOR)
    for _ in range(100):
        probs = _logistic(features @ coefs)
        gradient = features.T @ (probs - labels) + _PRIOR_STRENGTH * (
            coefs - _PLATT_PRIOR
        )
        hessian = (
            features.T * probs * (1 - probs)
        ) @ features + _PRIOR_STRENGTH * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs -= step / max(np.abs(step).max(), 1)
    return coefs


def _logistic(values: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-values))
