"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
from collections import Counter

import numpy as np
import pytest

from pricewright.llm.top_k import MAX_SCORE, exact_top_k, quantize
from tests.llm.corpus import collect_multiset, table, with_conflicting_columns

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>"


def reference_top_k(rows: list[tuple], k: int, query_stride: int) -> Counter:
    vectors = [
        (vec_id, [math.floor(256 * x) for x in values]) for vec_id, values in rows
    ]
    expected = Counter()
    for query_id, query in (row for row in vectors if row[0] % query_stride == 0):
        scores = [
            (vec_id, sum(x * y for x, y in zip(query, candidate)))
            for vec_id, candidate in vectors
            if vec_id != query_id
        ]
        neighbors = sorted(
            (-min(max(score, -MAX_SCORE), MAX_SCORE), vec_id)
            for vec_id, score in scores
        )[:k]
        expected.update(
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(neighbors, start=1)
        )
    return expected


def run_top_k(
    spark, rows: list[tuple], k: int, query_stride: int, **options
) -> Counter:
    vectors_df = quantize(
        with_conflicting_columns(table(spark, rows, EMBEDDING_SCHEMA))
    )
    return collect_multiset(
        exact_top_k(
            vectors_df.filter(f"vec_id % {query_stride} = 0"), vectors_df, k, **options
        )
    )


@pytest.mark.parametrize(("k", "block_size"), [(1, 1000), (5, 25)])
def test_matches_reference_with_many_tied_scores(spark, k, block_size):
    matrix = np.random.default_rng(3).normal(size=(600, 6))
    matrix[::3] = 3 * matrix[0]
    rows = list(enumerate(matrix.tolist()))[::-1]
    assert run_top_k(spark, rows, k, 10, block_size=block_size) == reference_top_k(
        rows, k, 10
    )


def test_handles_edge_case_vectors_and_drops_invalid_rows(spark):
    valid_rows = [
        (0, [0.5, -0.001]),
        (-1, [0.0, 0.0]),
        (2, []),
        (3, [1.0]),
        (4, [0.1, 0.2, 0.3]),
        (4, [0.1, 0.2, 0.3]),
    ]
    valid_rows += [
        (5, [2.0**20 + 1 / 256, 1 / 256]),
        (6, [2.0**20 + 3 / 256, 0.0]),
        (7, [1e15, 1e15]),
    ]
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan, 1.0]),
        (13, [1.0, -math.inf]),
        (None, [1.0, 1.0]),
    ]
    assert run_top_k(spark, invalid_rows + valid_rows, 20, 1) == reference_top_k(
        valid_rows, 20, 1
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(0, [1.0])], [(1, [1.0]), (3, [2.0])]],
    ids=["empty", "alone", "no query"],
)
def test_returns_empty_without_queries_or_candidates(spark, rows):
    assert run_top_k(spark, rows, 5, 2) == {}
