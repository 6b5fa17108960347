"""Test the top-k threshold algorithm against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import with_conflicting_columns
from visitflow.llm.corpus_sql import NEAREST_EMBEDDINGS
from visitflow.llm.top_k import SortedLists, nearest_embeddings, threshold_top_k


def brute_force_top_k(queries: dict, candidates: dict, k: int) -> list[tuple]:
    rows = []
    for query_id, query in queries.items():
        scores = {
            i: sum(a * b for a, b in zip(query, v)) for i, v in candidates.items()
        }
        top_ids = sorted(scores.keys() - {query_id}, key=lambda i: (-scores[i], i))[:k]
        rows += [(query_id, rank, i, scores[i]) for rank, i in enumerate(top_ids, 1)]
    return rows


@pytest.mark.parametrize(
    "width, spread", [(1, 3), (2, 2), (3, 50), (40, 100), (4, 10**9)]
)
def test_sorted_lists_return_exact_top_k_with_ties(width, spread):
    rng = np.random.default_rng(width)
    ids = rng.permutation(3000)
    vectors = rng.integers(-spread, spread + 1, (3000, width))
    vectors[0] = 0
    candidates = dict(zip(ids.tolist(), vectors.tolist()))
    for query_slice in (slice(0, 1), slice(1, 2), slice(0, 12)):
        top_ids, scores = SortedLists(ids, vectors).search(
            ids[query_slice], vectors[query_slice], 5
        )
        expected = brute_force_top_k(
            {i: candidates[i] for i in ids[query_slice].tolist()}, candidates, 5
        )
        assert list(zip(top_ids.ravel(), scores.ravel())) == [
            row[2:] for row in expected
        ]


def test_search_stops_early_when_top_k_exceeds_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3))
    index = SortedLists(np.arange(20_000), vectors)
    index.search(np.array([-1]), np.array([[5, -3, 1]]), 5)
    assert index.scored < 20_000 / 4


def test_sharded_and_blocked_search_matches_brute_force(spark):
    vectors = dict(
        enumerate(np.random.default_rng(2).integers(-3, 4, (400, 4)).tolist())
    )
    vectors |= {i: [3, 3, 3, 3] for i in range(400, 600)} | {600: [], 601: [9]}
    edge_case_rows = [
        (None, [9, 9, 9, 9]),
        (700, None),
        (701, [9, None]),
        (601, [9]),
        (601, [8]),
    ]
    vectors_df = spark.createDataFrame(
        [*vectors.items(), *edge_case_rows], "vec_id long, vector array<long>"
    )
    vectors_df = with_conflicting_columns(vectors_df)
    result_df = threshold_top_k(
        vectors_df.filter("vec_id % 10 < 2"),
        vectors_df,
        3,
        shard_rows=90,
        block_rows=50,
    )
    queries = {i: vector for i, vector in vectors.items() if i % 10 < 2}
    assert_same_rows(result_df, brute_force_top_k(queries, vectors, 3))


def test_skips_invalid_embeddings_and_ranks_all_candidates_when_fewer_than_k(
    spark, tmp_path
):
    rows = [
        (0, [0.5, -0.001]),
        (1, [1.0, 1.0]),
        (2, [-1.0, 0.0]),
        (50, [math.nan, 1.0]),
    ]
    rows += [(100, None), (3, [math.inf, 1.0]), (4, [None, 1.0]), (5, [3e38, 1.0])]
    embeddings_df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(0, 1, 1, 128 * 256 - 256), (0, 2, 2, -128 * 256)]
    assert_same_rows(nearest_embeddings(spark, str(tmp_path)), expected)


def test_nearest_embeddings_match_reference_sql(
    spark, sample, no_corpus, assert_states
):
    for corpus_dir in (sample, no_corpus):
        assert_states(
            NEAREST_EMBEDDINGS, nearest_embeddings(spark, corpus_dir), corpus_dir
        )
