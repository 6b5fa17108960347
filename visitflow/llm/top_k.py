"""Exact top-k inner-product search with Fagin's threshold algorithm.

See Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Candidates are
hash-partitioned into shards and queries into blocks, both of bounded size. Each block is searched
against each shard's sorted lists, and the per-shard results are merged into the global top ``k``.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.corpus import read_table, materialize_shared

_NO_SCORE = np.iinfo(np.int64).min
# Squared norms below this keep every inner product and partial sum within 64 bits.
_MAX_SQUARED_NORM = 9.2e18
_SCORING_BATCH_SIZE = 1024


class SortedLists:
    """An index of integer vectors with one sorted list per dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.scored = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` ids and scores for each query, excluding the query's own id.

        A list is scanned in descending order for a positive query weight and in ascending order for
        a negative one; every vector encountered is scored in full. The weighted sum of the
        components at the current depth is an upper bound for unseen vectors, so a query stops once
        its k-th score exceeds that bound. Scans are shared across queries.
        """
        best_ids = np.zeros((len(queries), k), np.int64)
        best_scores = np.full((len(queries), k), _NO_SCORE)
        active = np.arange(len(queries))
        unseen = np.ones(len(self.ids), bool)
        dimensions, depth = np.arange(queries.shape[1]), 0
        while len(active) and unseen.any():
            weights = queries[active]
            next_depth = min(2 * depth + k, len(self.ids))
            top = self.order[::-1][depth:next_depth]
            bottom = self.order[depth:next_depth]
            scan_top = (weights > 0).any(axis=0)
            scan_bottom = (weights < 0).any(axis=0)
            # Scan at least one list, even for an all-zero query where every vector ties.
            scan_top[0] = True
            candidates = np.union1d(top[:, scan_top], bottom[:, scan_bottom])
            candidates = candidates[unseen[candidates]]
            unseen[candidates] = False
            for start in range(0, len(candidates), _SCORING_BATCH_SIZE):
                batch = candidates[start : start + _SCORING_BATCH_SIZE]
                scores = _inner_products(weights, self.vectors[batch])
                scores[query_ids[active, None] == self.ids[batch]] = _NO_SCORE
                self.scored += scores.size
                best_ids[active], best_scores[active] = _merge_top_k(
                    best_ids[active], best_scores[active], self.ids[batch], scores
                )
            frontier = self.vectors[
                np.where(weights > 0, top[-1], bottom[-1]), dimensions
            ]
            terms = weights * frontier.astype(np.float64)
            # The bound may overflow int64, so it is summed in floating point and rounded up.
            upper_bound = terms.sum(axis=1) + 1e-9 * np.abs(terms).sum(axis=1)
            active = active[best_scores[active, -1] <= upper_bound]
            depth = next_depth
        return best_ids, best_scores


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using the much faster float64 when sums stay below 2**53."""
    max_abs_sum = (
        queries.shape[1] * float(np.abs(queries).max()) * float(np.abs(vectors).max())
    )
    dtype = np.float64 if max_abs_sum < 2**52 else np.int64
    return (queries.astype(dtype) @ vectors.astype(dtype).T).astype(np.int64)


def _merge_top_k(
    best_ids: np.ndarray, best_scores: np.ndarray, ids: np.ndarray, scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new ``scores`` into each row's current top k, breaking ties by smallest id."""
    n_queries, k = best_scores.shape
    threshold = best_scores[:, -1:]
    if (threshold == _NO_SCORE).any() and len(ids) > k:
        threshold = np.maximum(threshold, np.partition(scores, -k, axis=1)[:, -k, None])
    new_rows, new_columns = np.nonzero(scores >= threshold)
    rows = np.concatenate([np.repeat(np.arange(n_queries), k), new_rows])
    all_ids = np.concatenate([best_ids.ravel(), ids[new_columns]])
    all_scores = np.concatenate([best_scores.ravel(), scores[new_rows, new_columns]])
    order = np.lexsort((all_ids, ~all_scores, rows))
    top_indices = order[
        np.searchsorted(rows[order], np.arange(n_queries))[:, None] + np.arange(k)
    ]
    return all_ids[top_indices], all_scores[top_indices]


def _to_padded_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert each table's vectors to a matrix, zero-padded to a common width."""
    lengths = [pc.list_value_length(table["vector"]).to_numpy() for table in tables]
    width = max(row_lengths.max(initial=1) for row_lengths in lengths)
    matrices = [np.zeros((len(table), width), np.int64) for table in tables]
    for table, row_lengths, matrix in zip(tables, lengths, matrices):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
    return matrices


def _is_valid_vector(vector: Column) -> Column:
    """Return false or null if a vector is null, has null or non-finite values, or may overflow."""
    squared_norm = F.aggregate(
        vector, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return squared_norm < _MAX_SQUARED_NORM


def _partition_vectors(
    vectors: DataFrame, partition_col: str, rows_per_partition: int
) -> tuple[DataFrame, int]:
    """Return valid, deduplicated vectors with ``partition_col`` added, and the partition count."""
    vector = F.col("vector").cast("array<long>")
    valid_vectors = materialize_shared(
        vectors.filter(F.col("vec_id").isNotNull() & _is_valid_vector(vector))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
    )
    n_partitions = max(1, math.ceil(valid_vectors.count() / rows_per_partition))
    return (
        valid_vectors.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        ),
        n_partitions,
    )


def threshold_top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = 16_384,
    block_rows: int = 2_048,
) -> DataFrame:
    """Return each query's top ``k`` candidates by inner product as (query_id, rank, vec_id, score).

    Both DataFrames need ``vec_id`` and ``vector``, an integer array; other columns are ignored.
    Ties are broken by smallest ``vec_id`` and self-matches are excluded. If there are fewer than
    ``k`` candidates, all are returned. Shorter vectors are zero-padded. Rows are deduplicated by
    id, keeping the greatest vector. A row is skipped if its id, vector or any component is null, or
    if its norm is large enough (about 3 billion) that a score could overflow 64 bits.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    query_blocks, n_blocks = _partition_vectors(queries, "block", block_rows)
    candidate_shards, n_shards = _partition_vectors(candidates, "shard", shard_rows)

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        query_ids = block["vec_id"].to_numpy()
        weights, vectors = _to_padded_matrices(block, shard)
        ids, scores = SortedLists(shard["vec_id"].to_numpy(), vectors).search(
            query_ids, weights, k
        )
        has_score = scores != _NO_SCORE
        result_query_ids = np.repeat(query_ids, has_score.sum(axis=1))
        return pa.table(
            {
                "query_id": result_query_ids,
                "vec_id": ids[has_score],
                "score": scores[has_score],
            }
        )

    def replicate_and_group(df: DataFrame, partition_col: str, n_partitions: int):
        partition_ids = F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))
        return df.withColumn(partition_col, partition_ids).groupBy("block", "shard")

    shard_results = (
        replicate_and_group(query_blocks, "shard", n_shards)
        .cogroup(replicate_and_group(candidate_shards, "block", n_blocks))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked = shard_results.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component to ``floor(scale * x)``, or return null for an invalid vector."""
    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    return F.when(_is_valid_vector(scaled), F.transform(scaled, lambda x: F.floor(x)))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours by quantized inner product for every 50th ``vec_id``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize(F.col("embedding")).alias("vector"))
    return threshold_top_k(vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5)
