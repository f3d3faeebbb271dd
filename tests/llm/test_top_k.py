"""Test bit-sliced top-k search against brute-force scoring."""

import math
import random

import pytest

from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm import corpus
from waitmark.llm.top_k import build_index, nearest_embeddings, quantize, search
from waitmark.specification import expected_sql


def reference_top_k(rows, k):
    vectors = [
        (vec_id, tuple(math.floor(1024 * x) for x in embedding))
        for vec_id, embedding in rows
        if vec_id is not None
        and embedding is not None
        and all(x is not None and math.isfinite(x) for x in embedding)
    ]
    neighbors = []
    for query_id, query in set(vectors):
        candidates = sorted(
            (-sum(x * y for x, y in zip(query, vector)), candidate_id)
            for candidate_id, vector in vectors
            if candidate_id != query_id
        )
        neighbors += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(candidates[:k], 1)
        ]
    return neighbors


def run_search(spark, rows, k):
    vectors_df = quantize(
        corpus.with_conflicting_columns(
            spark.createDataFrame(rows, "vec_id long, embedding array<double>")
        )
    )
    return search(
        build_index(vectors_df, block_rows=70), vectors_df, k, block_queries=50
    ).collect()


def test_sample_embeddings_match_reference_sql(spark, medium_data):
    assert_matches_sql(
        nearest_embeddings(spark, medium_data),
        expected_sql(nearest_embeddings),
        medium_data,
    )


def test_ties_at_cutoff_are_broken_by_smaller_id_across_blocks(spark):
    rng = random.Random(0)
    rows = [
        (vec_id, [rng.choice([-1.0, 0.0, 0.0005, 1.0]) for _ in range(3)])
        for vec_id in range(-60, 150)
    ]
    rows += [
        (vec_id, [rng.gauss(0, 10 ** rng.randint(-3, 3)) for _ in range(9)])
        for vec_id in range(200, 260)
    ]
    assert_same_rows(run_search(spark, rows, 10), reference_top_k(rows, 10))


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [(1, [0.5])],
        [
            (1, [0.5, -0.25]),
            (1, [0.5, -0.25]),
            (2, [-0.0001]),
            (3, []),
            (4, [1.0] * 3_000),
            (None, [1.0]),
            (5, None),
        ]
        + [(6, [None, 1.0]), (7, [math.nan]), (8, [-math.inf])],
    ],
    ids=["empty", "alone", "odd"],
)
def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(
    spark, rows
):
    assert_same_rows(run_search(spark, rows, 10), reference_top_k(rows, 10))


def test_overflowing_scores_rank_correctly_and_raise_only_when_in_top_k(spark):
    rows = [(1, [2.0**30]), (2, [-(2.0**30)]), (3, [1.0])]
    assert_same_rows(run_search(spark, rows, 1), reference_top_k(rows, 1))
    with pytest.raises(Exception, match="does not fit 64 bits"):
        run_search(spark, rows, 2)


def test_out_of_range_finite_vector_raises(spark):
    with pytest.raises(Exception, match="Vector 2 does not fit 62 bits"):
        run_search(spark, [(1, [1.0]), (2, [1e30])], 1)
