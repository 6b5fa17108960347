"""Near-duplicate clustering with b-bit MinHash, verifying every edge on the full shingle sets.

Large duplicate clusters are never expanded into all of their pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Within each LSH bucket, every member is compared only with a pivot, the most central member. This
   connects almost all of a near-duplicate cluster at a cost linear in its size.
3. If a bucket still has multiple components, cross-component pairs are compared by signature, in
   tiles of bounded size. The bucket's largest component is never compared with itself.

Boilerplate can skew a bucket with documents that overlap but fall below the similarity threshold.
Before step 3, these are rebucketed by their rarest shingles, which keeps every similar pair in a
shared bucket with few false positives.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitflow.llm.corpus import (
    deduplicate_by_id,
    read_table,
    materialize_shared,
    select_texts,
)
from visitflow.llm.minhash import SKETCH_SCHEMA, MinHash
from visitflow.llm.ragged import split_batches, make_text_udf
from visitflow.operators.frames import spread, union_all
from visitflow.operators.graphs import connected_components
from visitflow.operators.joins import lookup_join

Batches = Iterator[pa.RecordBatch]

TILE_ROWS = 1024
_LINKS_PER_TASK = 1_000_000
_COMPARISON_BATCH_SIZE = 64
_PAIR_SCHEMA = "one long, other long"


def find_near_duplicate_components(
    docs: DataFrame, minhash: MinHash = MinHash(), tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return (doc_id, n_shingles, component_id, kept) for each row, ignoring extra input columns.

    ``component_id`` is the smallest id in a connected component of similar documents, and that
    document is marked ``kept``. Rows with a null id, a null text or no words match nothing. Rows
    that share an id are treated as one document with the union of their edges.
    """
    sketch = make_text_udf(minhash.sketch, SKETCH_SCHEMA)("text").alias("sketch")
    sketches = materialize_shared(
        spread(select_texts(docs)).select("doc_id", sketch).select("doc_id", "sketch.*")
    )
    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    sketch_columns = ("n_shingles", "buckets", "signature", "parities")
    sketch_aggs = [F.first(name).alias(name) for name in sketch_columns]
    unique_sketches = materialize_shared(
        valid_sketches.groupBy("set_digest").agg(
            F.min("doc_id").alias("doc_id"), *sketch_aggs
        )
    )

    members = materialize_shared(_get_bucket_members(unique_sketches))
    candidate_ids = members.select("doc_id").distinct()
    texts = materialize_shared(
        select_texts(docs).join(candidate_ids, "doc_id", "left_semi").distinct()
    )
    pivot_pairs = materialize_shared(
        _find_pivot_pairs(members, unique_sketches, minhash)
    )
    pivot_components = _find_connected_components(
        _confirmed(pivot_pairs, texts, minhash)
    )
    # Exclude pivots, which have already been compared with every member of their buckets.
    assignments = materialize_shared(
        members.filter(F.col("doc_id") != F.col("pivot"))
        .join(pivot_components, "doc_id", "left")
        .select(
            "bucket",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            "doc_id",
        )
    )
    assignments = _split_oversized_buckets(assignments, texts, minhash, tile_rows)
    tiles = _build_comparison_tiles(assignments, tile_rows).join(
        unique_sketches.drop("set_digest"), "doc_id"
    )
    tile_edges = _confirmed(
        materialize_shared(_tile_pairs(tiles, minhash)), texts, minhash
    )

    representatives = unique_sketches.select("set_digest", F.col("doc_id").alias("one"))
    exact_edges = valid_sketches.join(representatives, "set_digest").select(
        "one", F.col("doc_id").alias("other")
    )
    pivot_edges = pivot_components.select(
        F.col("component_id").alias("one"), F.col("doc_id").alias("other")
    )
    components = _find_connected_components(
        union_all([exact_edges, pivot_edges, tile_edges])
    )
    component_id = F.coalesce("component_id", "doc_id")
    return sketches.join(components, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _get_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, pivot) for buckets with more than one document.

    The pivot is the member with the most bucket collisions across all bands. Among edited copies,
    it is the closest to the original and so the most likely to be similar to each of the others.
    """
    doc_buckets = sketches.select(F.explode("buckets").alias("bucket"), "doc_id")
    shared_buckets = doc_buckets.groupBy("bucket").count().filter(F.col("count") > 1)
    collision_count = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    members = materialize_shared(
        lookup_join(doc_buckets, shared_buckets, ["bucket"]).select(
            "bucket", "doc_id", collision_count
        )
    )
    pivot = F.max(F.struct("company", "doc_id"))["doc_id"].alias("pivot")
    return lookup_join(
        members.drop("company"), members.groupBy("bucket").agg(pivot), ["bucket"]
    )


def _join_pair_column(pairs: DataFrame, docs: DataFrame, column: str) -> DataFrame:
    """Join ``docs`` to both sides of each pair, adding ``one_<column>`` and ``other_<column>``."""
    for side in ("other", "one"):
        lookup = docs.select(
            F.col("doc_id").alias(side), F.col(column).alias(f"{side}_{column}")
        )
        pairs = pairs.join(lookup, side)
    return pairs


def _to_matrix(list_array: pa.Array) -> np.ndarray:
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def _find_pivot_pairs(
    members: DataFrame, sketches: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return the (pivot, member) candidate pairs that pass the signature similarity filter."""
    min_estimate = minhash.least_estimate

    def filter_by_signature(batches: Batches) -> Batches:
        for batch in batches:
            signatures = (
                _to_matrix(batch[name]) for name in ("one_signature", "other_signature")
            )
            yield batch.select(["one", "other"]).filter(
                minhash.estimate(*signatures) >= min_estimate
            )

    pairs = (
        members.selectExpr("pivot AS one", "doc_id AS other")
        .filter("one != other")
        .distinct()
    )
    return _join_pair_column(pairs, sketches, "signature").mapInArrow(
        filter_by_signature, _PAIR_SCHEMA
    )


def _confirmed(pairs: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the pairs whose full shingle sets meet the similarity threshold."""

    def verify_pairs(batches: Batches) -> Batches:
        for batch in split_batches(batches, "other_text"):
            encoded = pa.concat_arrays(
                [batch["one_text"], batch["other_text"]]
            ).dictionary_encode()
            shingle_sets = minhash.shingle_sets(encoded.dictionary)
            index_pairs = encoded.indices.to_numpy().reshape(2, -1).T.tolist()
            is_similar = [
                len(shingle_sets[j]) > 0
                and minhash.are_similar(shingle_sets[i], shingle_sets[j])
                for i, j in index_pairs
            ]
            yield batch.select(["one", "other"]).filter(np.array(is_similar))

    return _join_pair_column(pairs, texts, "text").mapInArrow(
        verify_pairs, _PAIR_SCHEMA
    )


def _find_unresolved_buckets(assignments: DataFrame) -> DataFrame:
    """Return the buckets that contain more than one component.

    ``largest`` is the id of the bucket's largest component, ``mains`` is that component's row
    count, and ``strays`` is the total row count of the smaller components.
    """
    component_size = F.col("count")
    return (
        assignments.groupBy("bucket", "component_id")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct(component_size, "component_id"))["component_id"].alias(
                "largest"
            ),
            F.max(component_size).alias("mains"),
            (F.sum(component_size) - F.max(component_size)).alias("strays"),
        )
        .filter(F.col("strays") > 0)
    )


def _split_oversized_buckets(
    assignments: DataFrame, texts: DataFrame, minhash: MinHash, tile_rows: int
) -> DataFrame:
    """Replace unresolved buckets larger than ``tile_rows`` with buckets keyed by rare shingles."""
    is_oversized = F.col("mains") + F.col("strays") > tile_rows
    oversized_buckets = materialize_shared(
        _find_unresolved_buckets(assignments).filter(is_oversized).select("bucket")
    )
    if oversized_buckets.isEmpty():
        return assignments
    docs_to_rebucket = (
        assignments.join(oversized_buckets, "bucket")
        .select("component_id", "doc_id")
        .distinct()
    )
    rebucketed = _build_prefix_filter_buckets(
        texts.join(docs_to_rebucket, "doc_id"), minhash
    )
    return materialize_shared(
        assignments.join(oversized_buckets, "bucket", "left_anti").unionByName(
            rebucketed
        )
    )


def _build_prefix_filter_buckets(docs: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (bucket, component_id, doc_id) such that any two similar documents share a bucket.

    Uses prefix filtering (Xiao et al., 2008). With shingles globally ordered by ascending
    frequency, the overlap of two sets is bounded by the length of either suffix starting at their
    first shared shingle. A document therefore needs a shingle's bucket only if that suffix is long
    enough to match the smallest document containing the shingle.
    """

    def explode_shingles(batches: Batches) -> Batches:
        for batch in split_batches(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
            metadata = batch.drop_columns("text").append_column("size", pa.array(sizes))
            exploded = metadata.take(np.repeat(np.arange(len(shingle_sets)), sizes))
            yield exploded.append_column(
                "bucket", pa.array(np.concatenate(shingle_sets).view(np.int64))
            )

    shingles = materialize_shared(
        docs.select(
            "component_id", "doc_id", F.hash("text").alias("text_hash"), "text"
        ).mapInArrow(
            explode_shingles,
            "component_id long, doc_id long, text_hash int, size long, bucket long",
        )
    )
    shared_shingles = (
        shingles.groupBy("bucket")
        .agg(F.count("*").alias("holders"), F.min("size").alias("smallest"))
        .filter(F.col("holders") > 1)
    )
    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.desc("holders"), "bucket"
    )
    suffix_length = F.col("left")
    size = F.col("size")
    threshold_percent = minhash.percent
    return (
        lookup_join(shingles, shared_shingles, ["bucket"])
        .withColumn("left", F.row_number().over(frequency_window).cast("long"))
        .filter(
            100 * suffix_length
            >= threshold_percent
            * (size + F.greatest(F.col("smallest") - suffix_length, F.lit(0)))
        )
        .select("bucket", "component_id", "doc_id")
    )


def _build_comparison_tiles(assignments: DataFrame, tile_rows: int) -> DataFrame:
    """Return (bucket, left, right, block, component_id, doc_id) for the remaining comparisons.

    A bucket's members are hash-partitioned into blocks: first the minor blocks, for its smaller
    components, then the main blocks, for its largest. A tile pairs a minor block, ``left``, with
    itself or a later block, ``right``.

    Tiles are roughly square. Small minor blocks are cheap to replicate, so the largest component is
    then split into more blocks. This spreads it over more tasks, while the replicated rows take no
    more space than the component itself.
    """
    min_block_rows = F.lit(math.ceil(tile_rows / 8))
    main_block_rows = F.least(F.greatest("strays", min_block_rows), F.lit(tile_rows))
    n_minor_blocks = F.ceil(F.col("strays") / tile_rows)
    n_main_blocks = F.ceil(F.col("mains") / main_block_rows)
    is_minor = F.col("component_id") != F.col("largest")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(is_minor, F.pmod(doc_hash, n_minor_blocks)).otherwise(
        n_minor_blocks + F.pmod(doc_hash, n_main_blocks)
    )
    partner_blocks = F.sequence(
        F.lit(0),
        F.when(is_minor, n_minor_blocks + n_main_blocks).otherwise(n_minor_blocks) - 1,
    )
    return (
        lookup_join(assignments, _find_unresolved_buckets(assignments), ["bucket"])
        .select("*", block.alias("block"), F.explode(partner_blocks).alias("partner"))
        .select(
            "bucket",
            F.least("block", "partner").alias("left"),
            F.greatest("block", "partner").alias("right"),
            "block",
            "component_id",
            "doc_id",
        )
    )


def _iter_tiles(batches: Batches) -> Iterator[dict[str, np.ndarray]]:
    """Yield each tile as a dict of column arrays. The batches must be sorted by tile key."""
    pending_tile: dict[str, np.ndarray] = {}
    for batch in batches:
        columns = {
            name: (
                _to_matrix(values)
                if pa.types.is_list(values.type)
                else values.to_numpy()
            )
            for name, values in zip(batch.column_names, batch.columns)
        }
        for name, pending_values in pending_tile.items():
            columns[name] = np.concatenate([pending_values, columns[name]])
        tile_keys = np.column_stack(
            [columns["bucket"], columns["left"], columns["right"]]
        )
        tile_starts = [
            0,
            *(np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1),
        ]
        for start, end in pairwise(tile_starts):
            yield {name: values[start:end] for name, values in columns.items()}
        pending_tile = {
            name: values[tile_starts[-1] :] for name, values in columns.items()
        }
    if pending_tile:
        yield pending_tile


def _tile_pairs(tiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the cross-component candidate pairs that pass the sketch similarity filters."""
    min_estimate = minhash.least_estimate

    def iter_candidate_pairs(
        tile: dict[str, np.ndarray],
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        doc_ids = tile["doc_id"]
        sizes = tile["n_shingles"]
        signatures = tile["signature"]
        parities = tile["parities"]
        left_rows, right_rows = (
            np.flatnonzero(tile["block"] == tile[side]) for side in ("left", "right")
        )
        for start in range(0, len(left_rows), _COMPARISON_BATCH_SIZE):
            left_chunk = left_rows[start : start + _COMPARISON_BATCH_SIZE, None]
            is_eligible = (
                tile["component_id"][left_chunk] != tile["component_id"][right_rows]
            )
            is_eligible &= (
                100 * sizes[left_chunk] >= minhash.percent * sizes[right_rows]
            )
            is_eligible &= (
                100 * sizes[right_rows] >= minhash.percent * sizes[left_chunk]
            )
            if tile["left"][0] == tile["right"][0]:
                is_eligible &= left_chunk < right_rows
            rows, columns = np.nonzero(is_eligible)
            left_idx = left_chunk[rows, 0]
            right_idx = right_rows[columns]
            is_candidate = (
                minhash.estimate(signatures[left_idx], signatures[right_idx])
                >= min_estimate
            )
            combined_sizes = sizes[left_idx] + sizes[right_idx]
            is_candidate &= minhash.could_be_similar(
                combined_sizes, parities[left_idx], parities[right_idx]
            )
            if is_candidate.any():
                left_idx = left_idx[is_candidate]
                right_idx = right_idx[is_candidate]
                # Deduplicate pairs that collide in multiple bands by emitting only from the first.
                is_current_band = tile["buckets"][left_idx] == tile["bucket"][0]
                first_shared_band = (
                    tile["buckets"][left_idx] == tile["buckets"][right_idx]
                ).argmax(axis=1)
                should_emit = first_shared_band >= is_current_band.argmax(axis=1)
                yield doc_ids[left_idx[should_emit]], doc_ids[right_idx[should_emit]]

    def compare_tiles(batches: Batches) -> Batches:
        for tile in _iter_tiles(batches):
            for left_ids, right_ids in iter_candidate_pairs(tile):
                if len(left_ids):
                    yield pa.record_batch([left_ids, right_ids], names=["one", "other"])

    tile_keys = ("bucket", "left", "right")
    return (
        tiles.repartition(*tile_keys)
        .sortWithinPartitions(*tile_keys)
        .mapInArrow(compare_tiles, _PAIR_SCHEMA)
    )


def _find_connected_components(edges: DataFrame) -> DataFrame:
    """Return (doc_id, component_id) for every document with an edge to another.

    Each task first reduces a bounded partition of the edges to star graphs, which avoids most of
    the distributed iterations.
    """
    edges = materialize_shared(edges.filter(F.col("one") != F.col("other")))
    n_partitions = max(1, math.ceil(edges.count() / _LINKS_PER_TASK))
    star_edges = edges.repartition(n_partitions).mapInArrow(
        _union_find_partition, _PAIR_SCHEMA
    )
    return materialize_shared(
        connected_components(star_edges).toDF("doc_id", "component_id")
    )


def _union_find_partition(batches: Batches) -> Batches:
    """Run union-find on a partition, linking each node to the smallest in its local component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    for batch in batches:
        for edge in zip(batch["one"].to_pylist(), batch["other"].to_pylist()):
            min_root, max_root = sorted(map(find_root, edge))
            if min_root != max_root:
                parents[max_root] = min_root
    leaves = list(parents)
    columns = {"one": [find_root(node) for node in leaves], "other": leaves}
    yield pa.record_batch(
        {name: pa.array(nodes, pa.int64()) for name, nodes in columns.items()}
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Keep one unmodified row per cluster, the one with the smallest id, plus all null-id rows."""
    components = find_near_duplicate_components(docs, minhash)
    duplicate_ids = materialize_shared(
        components.filter(~F.col("kept")).select("doc_id")
    )
    docs_with_id = docs.filter(F.col("doc_id").isNotNull())
    deduplicated = deduplicate_by_id(
        docs_with_id.join(
            duplicate_ids,
            docs_with_id["doc_id"] == duplicate_ids["doc_id"],
            "left_anti",
        )
    )
    return deduplicated.union(docs.filter(F.col("doc_id").isNull()))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster, linking those that share 75% of their five-word shingles."""
    return find_near_duplicate_components(read_table(spark, folder, "documents"))
