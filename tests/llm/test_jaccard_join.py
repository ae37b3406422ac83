from collections import Counter
from itertools import combinations
from random import Random

import pyarrow as pa

from rowferry.llm import jaccard_join
from rowferry.llm.arrays import hamming_distances
from rowferry.llm.jaccard_join import JaccardJoin
from rowferry.llm.shingles import ShingleSets, fold_signatures
from tests.llm.helpers import (
    EDGE_CASE_ROWS,
    altered,
    documents,
    generate_text,
    get_component_min_ids,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return frozenset(
        tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
    )


def make_corpus():
    """Build a corpus of near-duplicate edge cases.

    Includes a cluster near the similarity threshold, a chain across size bands, shared boilerplate
    and a pair exactly at the threshold.
    """
    texts = [altered(generate_text(1, 80), seed, seed % 4) for seed in range(120)]
    texts += [generate_text(2, num_words) for num_words in (20, 24, 30, 38, 49, 64, 90)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + seed, 3 + seed)}"
        for seed in range(30)
    ]
    texts += [
        generate_text(4, 34),
        generate_text(4, 44),
        generate_text(5, 33),
        generate_text(5, 44),
    ]
    Random(0).shuffle(texts)
    return [*EDGE_CASE_ROWS, *enumerate(texts)]


def test_tiled_join_pairs_and_components_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_FIRST_CHOICES", 1)
    rows = make_corpus()
    ids = [doc_id for doc_id, _ in rows]
    sets = [shingles(text) for _, text in rows]
    edges = {}
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        if (overlap := len(a & b)) and 4 * overlap >= 3 * (
            union := len(a) + len(b) - overlap
        ):
            edges[i, j] = overlap / union
    assert 0.75 in edges.values()

    join = JaccardJoin(documents(spark, rows), tile_sets=16)
    actual = join.components().collect()
    component_ids = get_component_min_ids(ids, edges)
    expected = Counter(zip(ids, map(len, sets), component_ids, strict=True))
    assert (
        Counter((row.doc_id, row.n_shingles, row.component_id) for row in actual)
        == expected
    )
    assert sum(row.kept for row in actual) == len(
        set(get_component_min_ids(range(len(ids)), edges))
    )
    assert all(row.doc_id == row.component_id for row in actual if row.kept)

    similarities = {
        frozenset([sets[i], sets[j]]): v for (i, j), v in edges.items() if v < 1
    }
    assert sorted(row.jaccard for row in join.pairs().collect()) == sorted(
        similarities.values()
    )


def test_folded_signature_distance_never_exceeds_symmetric_difference():
    texts = [
        altered(generate_text(1, num_words), num_words, 2)
        for num_words in range(10, 400, 13)
    ]
    signatures = fold_signatures(ShingleSets.of(pa.array(texts), 5).signatures())
    distances = hamming_distances(signatures, signatures)
    for (i, a), (j, b) in combinations(enumerate(map(shingles, texts)), 2):
        assert 0 < distances[i, j] <= len(a ^ b)
