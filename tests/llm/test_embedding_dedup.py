import math
from collections import Counter

import numpy as np

from rowferry.llm.embedding_dedup import find_embedding_duplicates
from rowferry.sources.frames import create_small_df
from tests.llm.helpers import get_component_min_ids

SCHEMA = "vec_id bigint, embedding array<double>, node string"


def make_vector_with_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def run(spark, rows, **options):
    vectors_df = create_small_df(spark, [(*row, "clash") for row in rows], SCHEMA)
    return find_embedding_duplicates(vectors_df, **options).collect()


def test_cluster_larger_than_window_and_edge_case_vectors_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base = list(rng.standard_normal((100, 32)))
    vectors = [
        *base,
        *(make_vector_with_similarity(base[0], 0.995, rng) for _ in range(90)),
    ]
    vectors += [base[1]] * 5 + [
        make_vector_with_similarity(base[1], 0.99, rng),
        base[2] * 3,
        -base[3],
    ]
    ids = [None, *range(1, len(vectors) - 1), 7]
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    expected = Counter(
        zip(
            ids,
            adjacency.sum(axis=1) - 1,
            get_component_min_ids(ids, np.argwhere(adjacency)),
        )
    )

    singletons = [
        None,
        [],
        [0.0] * 32,
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    singletons += [[*base[4], 0.0]]
    expected.update((-n, 0, -n) for n in range(1, len(singletons) + 1))
    expected.update([(1000, 1, 1000), (1001, 1, 1000)])
    rows = [
        *zip(ids, map(list, vectors)),
        *((-n, v) for n, v in enumerate(singletons, 1)),
    ]
    actual = run(
        spark, [*rows, (1000, [1e300, 1e300]), (1001, [1e-300, 1e-300])], window=8
    )

    assert Counter(row[:3] for row in actual) == expected
    assert all(row.kept == (row.vec_id == row.component_id) for row in actual)


def test_high_recall_just_above_threshold_and_no_matches_below(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((1000, 64))
    neighbors = [
        make_vector_with_similarity(v, 0.9001 if n < 800 else 0.8999, rng)
        for n, v in enumerate(base)
    ]
    actual = run(spark, enumerate(map(list, [*base, *neighbors])), window=32)
    degrees = {row.vec_id: row.n_links for row in actual}
    assert sum(degrees[n] for n in range(800)) >= 0.98 * 800
    assert max(degrees.values()) == 1 and not any(degrees[n] for n in range(800, 1000))
