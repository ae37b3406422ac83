from collections import Counter
from random import Random

import numpy as np
import pytest

from rowferry.llm.block_max import BlockMaxIndex
from rowferry.llm.toxicity import fit_toxicity, score_toxicity
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import EDGE_CASE_ROWS, documents

# Synthetic words that stand in for real insults.
INSULTS = ["gronkish", "gronked", "snarfle", "blort"]


def test_index_finds_exact_nearest_neighbours_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = rng.integers(1, 5, (3000, 30)) * (rng.random((3000, 30)) < 0.05) / 4
    index = BlockMaxIndex(*np.nonzero(vectors), vectors[vectors > 0], block_vectors=8)
    score_results, original_score = [], index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: score_results.append(result := original_score(*args)) or result,
    )

    candidate_count = 0
    for query in vectors[:60]:
        dot_products = vectors @ query
        expected = np.argsort(-dot_products, kind="stable")[
            : min(7, np.count_nonzero(dot_products))
        ]
        actual, scores = index.nearest(np.flatnonzero(query), query[query > 0], 7)
        assert (
            actual.tolist() == expected.tolist()
            and (scores == dot_products[expected]).all()
        )
        candidate_count += np.count_nonzero(dot_products)
    assert sum(len(vector_ids) for vector_ids, _ in score_results) < candidate_count / 2


def test_scores_reflect_labelled_neighbours_and_include_evidence(spark):
    rng = Random(0)

    def make_text(insult_count):
        words = ["".join(rng.choices("aeiklmt", k=3)) for _ in range(60)]
        return " ".join(words + rng.choices(INSULTS, k=insult_count))

    train_rows = [(n, make_text(2 * (n % 5 == 0))) for n in range(300)]
    labels = [(n, int(n % 5 == 0)) for n in range(300)]
    labels += [(0, 0), (1, None), (None, 1), (999, 1), (-1, 0), (-8, 0), (-9, 0)]
    model = fit_toxicity(
        documents(spark, [*train_rows, *EDGE_CASE_ROWS]),
        create_small_df(spark, labels, "doc_id bigint, toxic int"),
        most_examples=250,
    )

    test_rows = [(1, make_text(0)), (2, f"{make_text(0)} “SNARFLE”, blort! " * 2000)]
    test_rows += [
        (3, f"{make_text(0)} gronking gronky"),
        (4, f"{make_text(0) * 2000} blort"),
    ]
    scored_rows = score_toxicity(
        documents(spark, [*test_rows, *EDGE_CASE_ROWS]), model
    ).collect()
    assert Counter(row.doc_id for row in scored_rows) == Counter(
        n for n, _ in [*test_rows, *EDGE_CASE_ROWS]
    )
    for row in scored_rows:
        if row.doc_id in (2, 3):
            similarities = [neighbour.cosine for neighbour in row.evidence]
            assert row.score > 0.9 and similarities == sorted(
                similarities, reverse=True
            )
            assert all(
                neighbour.toxic == (neighbour.doc_id % 5 == 0)
                for neighbour in row.evidence
            )
        else:
            assert row.score == pytest.approx(0, abs=0.05)
