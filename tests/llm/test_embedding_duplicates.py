import math
from collections import Counter

import numpy as np

from staycourse.llm.embedding_duplicates import group_similar_vectors
from staycourse.operators.frames import create_literal_df
from tests.llm.helpers import (
    connected_components,
    collect_row_counts,
    with_clashing_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


def make_vector_with_similarity(vector, cosine, rng):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ unit) * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_links_match_brute_force_near_threshold(spark, as_if_large):
    rng = np.random.default_rng(3)
    # A heavy-tailed distribution makes the quantisation coarse.
    base = list(rng.standard_cauchy(size=(300, 48)))
    near_threshold = [
        make_vector_with_similarity(v, 0.95 + rng.choice([-1e-9, 1e-9]), rng) * 7
        for v in base
    ]
    cluster = [
        make_vector_with_similarity(base[0], rng.uniform(0.96, 0.99), rng)
        for _ in range(2200)
    ]
    vectors = rng.permutation(base + near_threshold + cluster + [cluster[0]] * 300)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit @ unit.T >= 0.95
    groups = connected_components(
        range(len(unit)), np.argwhere(np.triu(adjacency)).tolist()
    )
    expected = Counter(
        (n, adjacency[n].sum() - 1, group, n == group) for n, group in groups.items()
    )
    vectors_df = create_literal_df(spark, enumerate(vectors.tolist()), VECTOR_SCHEMA)
    assert collect_row_counts(group_similar_vectors(vectors_df)) == expected


def test_handles_edge_case_vectors_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        *[
            (20, [1.0, 1.0]),
            (20, [1.0, 1.0]),
            (21, [1e300, 1.1e300]),
            (22, [1e-300, 1e-300]),
        ],
        *[(None, [1.0, 1.0]), (23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0])],
    ]
    vectors_df = create_literal_df(
        spark, [*enumerate(invalid_vectors), *valid_rows], VECTOR_SCHEMA
    )
    result_df = group_similar_vectors(
        with_clashing_columns(vectors_df, "n_links", "digest", "tile")
    )
    singletons = [(n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 23, 24]]
    assert collect_row_counts(result_df) == Counter(
        singletons + [(n, 3, 20, n == 20) for n in (20, 20, 21, 22)]
    )
    assert group_similar_vectors(vectors_df.limit(0)).isEmpty()
