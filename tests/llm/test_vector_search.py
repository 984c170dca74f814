"""Test pruned top-k vector search against brute-force scoring of all pairs."""

import math
from itertools import zip_longest

import numpy as np
import pytest

from ratelane.llm import segment_bounds, vector_search
from ratelane.llm.segment_bounds import Block
from tests.llm.corpora import documents


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int, metric: str
) -> list[tuple]:
    sign, term = (
        (-1, lambda x, y: x * y)
        if metric == "inner_product"
        else (1, lambda x, y: (x - y) ** 2)
    )
    matches = []
    for query_id, query in queries:
        aligned = (
            (candidate_id, zip_longest(query, vector, fillvalue=0))
            for candidate_id, vector in candidates
            if candidate_id != query_id
        )
        scored = sorted(
            (sign * sum(term(*pair) for pair in pairs), candidate_id)
            for candidate_id, pairs in aligned
        )
        matches += [
            (query_id, rank, candidate_id, sign * score)
            for rank, (score, candidate_id) in enumerate(scored[:k], start=1)
        ]
    return sorted(matches)


@pytest.mark.parametrize("metric", vector_search.METRICS)
def test_blockwise_top_k_matches_brute_force_with_ties_and_edge_cases(
    spark, monkeypatch, metric
):
    monkeypatch.setattr(vector_search, "BLOCK_COMPONENTS", 500)
    vectors = np.random.default_rng(0).integers(-3, 4, (300, 21)).tolist()
    valid_rows = [
        *enumerate([*vectors, *[vectors[0]] * 150, [], [5], [0] * 21, [9] * 40]),
        (7, vectors[7]),
    ]
    queries = valid_rows[::12] + valid_rows[-5:-1]
    invalid_rows = [(None, vectors[0]), (900, None), (901, [9, None])]
    schema = "vec_id long, embedding array<int>"
    input_dfs = documents(spark, queries * 2 + invalid_rows, schema), documents(
        spark, valid_rows + invalid_rows, schema
    )
    actual = vector_search.top_k(*input_dfs, 5, metric).collect()
    assert sorted(map(tuple, actual)) == brute_force_top_k(
        queries, valid_rows, 5, metric
    )


@pytest.mark.parametrize("metric", vector_search.METRICS)
def test_best_matches_returns_exact_top_k_for_large_candidate_block(metric):
    vectors = np.random.default_rng(1).integers(-2, 3, (6000, 9))
    queries = Block(np.arange(8), vectors[:8])
    candidates = Block(np.arange(6000)[::-1], vectors[::-1])
    query_ids, candidate_ids, _ = segment_bounds.best_matches(
        queries, candidates, 4, metric == "squared_distance"
    )
    rows = list(enumerate(vectors.tolist()))
    assert list(zip(query_ids, candidate_ids)) == [
        (query_id, candidate_id)
        for query_id, _, candidate_id, _ in brute_force_top_k(rows[:8], rows, 4, metric)
    ]


def test_finer_bounds_are_tighter_and_prune_most_pairs():
    vectors = np.random.default_rng(2).normal(size=(400, 64))
    block = Block(np.arange(400), vectors)
    all_indices = np.arange(400)
    bounds = [matrix @ matrix.T for matrix in (*block.statistics, vectors)]
    assert all(
        (coarse >= fine - 1e-9).all() for coarse, fine in zip(bounds, bounds[1:])
    )
    rows, _ = segment_bounds.prune_pairs(
        block, all_indices, block, all_indices, np.full(400, 45.0), False
    )
    assert len(rows) < 0.01 * 400**2


def test_top_k_handles_few_candidates_non_finite_components_and_empty_tables(spark):
    rows = [
        (1, [0.5, 1.0]),
        (2, [2.0, 0.25]),
        (3, [math.nan, 1.0]),
        (4, [-math.inf, 1.0]),
    ]
    vectors = documents(spark, rows, "vec_id long, embedding array<float>")
    assert sorted(map(tuple, vector_search.top_k(vectors, vectors, 5).collect())) == [
        (1, 1, 2, 1.25),
        (2, 1, 1, 1.25),
    ]
    assert vector_search.top_k(vectors, vectors.limit(0), 5).collect() == []
    assert vector_search.top_k(vectors.limit(0), vectors, 5).collect() == []
