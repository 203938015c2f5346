import math

import numpy as np
import pytest

from marketlake.llm import embedding_dedup, queries
from marketlake.llm.embedding_dedup import embedding_near_duplicates, choose_lsh_params
from marketlake.llm.queries_sql import EMBEDDING_DEDUP
from tests.llm.corpus import assert_matches_sql, with_conflicting_columns, write_tables
from tests.rows import make_df, values

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def make_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to the unit ``vector``."""
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_sample_embeddings_match_brute_force(spark, data_dir):
    assert_matches_sql(
        queries.embedding_dedup(spark, data_dir), EMBEDDING_DEDUP, data_dir
    )


def test_borderline_pairs_chains_and_dense_clusters_match_brute_force(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "BUCKET_VECTORS", 16)
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 50)
    rng = np.random.default_rng(8)
    anchors = [make_vector_with_cosine(np.eye(32)[0], 0.0, rng) for _ in range(200)]
    cosines = [0.9499, 0.9501] * 100
    vectors = anchors + [
        make_vector_with_cosine(anchor, cosine, rng)
        for anchor, cosine in zip(anchors, cosines)
    ]
    vectors += [
        3 * make_vector_with_cosine(anchors[0], 0.976, rng) for _ in range(150)
    ] + [anchors[1]] * 100
    for _ in range(30):
        vectors.append(make_vector_with_cosine(vectors[-1], 0.96, rng))
    edge_cases = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 2.0],
    ] * 2
    rows = list(
        enumerate(
            [vector.tolist() for vector in vectors] + edge_cases + [[1.0, 2.0, 0.0]]
        )
    )
    input_dir = write_tables(
        tmp_path, embeddings=with_conflicting_columns(make_df(EMBEDDING_SCHEMA, rows))
    )
    assert_matches_sql(
        queries.embedding_dedup(spark, input_dir), EMBEDDING_DEDUP, input_dir
    )


def test_handles_extreme_magnitudes_duplicate_rows_and_null_ids(spark):
    rows = [
        (1, [3e300, 4e300]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (None, [3.0, 4.0]),
    ]
    result = embedding_near_duplicates(
        make_df(EMBEDDING_SCHEMA, [*rows, (3, [-3.0, -4.0])])
    )
    assert values(result, *result.columns) == [
        (None, 0, None, True),
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert embedding_near_duplicates(make_df(EMBEDDING_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("vectors", [0, 10**3, 10**6, 10**10])
def test_lsh_params_bound_false_negative_rate_at_every_scale(vectors):
    num_tables, num_bits = choose_lsh_params(vectors, 0.95, 1e-4)
    assert (1 - (1 - math.acos(0.95) / math.pi) ** num_bits) ** num_tables <= 1e-4
    assert vectors / 2**num_bits <= embedding_dedup.BUCKET_VECTORS
