"""Test near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns
from visitflow.llm import near_duplicates
from visitflow.llm.corpus_sql import NEAR_DUPLICATE_GROUPS
from visitflow.llm.minhash import MinHash
from visitflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_components,
    near_duplicate_groups,
)


def make_numbered_text(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = str(rng.random())
    return " ".join(words)


def brute_force_components(rows: list[tuple[int, str | None]]) -> list[tuple]:
    shingle_sets = {}
    for doc_id, text in rows:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        shingle_sets[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (i, left), (j, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if (
            overlap
            and 100 * overlap >= 75 * (len(left) + len(right) - overlap)
            and j not in groups[i]
        ):
            groups |= dict.fromkeys(groups[i] | groups[j], groups[i] | groups[j])
    return [
        (i, len(shingle_sets[i]), min(groups[i]), i == min(groups[i]))
        for i in shingle_sets
    ]


@pytest.mark.parametrize("bits", [1, 2, 4])
def test_similarity_estimate_corrects_for_hash_collisions(bits):
    minhash = MinHash(bits=bits)
    for shift, similarity in [(0, 1), (100, 0.75), (350, 1 / 3), (700, 0)]:
        starts = [10_000 * i + offset for i in range(40) for offset in (0, shift)]
        sketches = minhash.sketch(
            pa.array([make_numbered_text(start, start + 704) for start in starts])
        )
        signatures = np.array(sketches.field("signature").to_pylist())
        assert signatures.shape[1] * 64 == bits * minhash.minima
        estimates = minhash.estimate(signatures[::2], signatures[1::2])
        assert estimates.mean() == pytest.approx(similarity, abs=0.02)
        assert all((estimates >= minhash.least_estimate) == (similarity >= 0.75))


@pytest.mark.parametrize(("shared", "shingles"), [(3, 4), (6, 8)])
def test_groups_all_short_texts_at_similarity_threshold(spark, shared, shingles):
    # Pairs have disjoint vocabularies, so each pair can be compared independently.
    pairs = [
        [
            (start + size, make_numbered_text(start, start + size + 4))
            for size in (shared, shingles)
        ]
        for start in range(0, 300_000, 100)
    ]
    expected = [row for pair in pairs for row in brute_force_components(pair)]
    assert sum(is_kept for *_, is_kept in expected) == len(pairs)
    components_df = find_near_duplicate_components(
        documents(spark, [row for pair in pairs for row in pair])
    )
    assert components_df.filter("kept").count() == len(pairs)
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("tile_rows", [3, 1024])
def test_components_match_brute_force(spark, tile_rows):
    rng = random.Random(1)
    variants = [prose(1, 150)]
    while len(variants) < 250:
        variants.append(
            apply_random_edits(rng, rng.choice(variants), rng.randint(1, 7))
        )
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *variants,
        "A b",
        "a\tB",
        "É",
        "é",
        "a b c d e",
        "a b c d e f",
    ]
    texts += [
        make_numbered_text(0, 79),
        make_numbered_text(0, 104),
        make_numbered_text(200, 278),
        make_numbered_text(200, 304),
    ]
    texts += [make_numbered_text(1000 + 10 * i, 1100 + 10 * i) for i in range(30)]
    texts += [
        f"{prose(2, 100)} {prose(100 + i, rng.randint(5, 60))}" for i in range(80)
    ]
    texts += [prose(3, 40_000), apply_random_edits(rng, prose(3, 40_000), 500)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        find_near_duplicate_components(docs, tile_rows=tile_rows),
        brute_force_components(rows),
    )


def test_comparison_count_is_linear_in_group_size(spark, monkeypatch):
    pair_counts = []
    confirm_pairs = near_duplicates._confirmed

    def confirm_pairs_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return confirm_pairs(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_pairs_spy)
    rng, original = random.Random(2), prose(1, 150)
    # Five edits usually prevent a match, so many texts fall just below the similarity threshold.
    rows = [(i, apply_random_edits(rng, original, 6 - i % 7)) for i in range(1000)]
    assert_same_rows(
        find_near_duplicate_components(documents(spark, rows)),
        brute_force_components(rows),
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_documents_that_share_only_boilerplate_are_not_paired(spark, monkeypatch):
    tile_row_counts = []
    generate_pairs = near_duplicates._tile_pairs

    def generate_pairs_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return generate_pairs(tiles, *args)

    monkeypatch.setattr(near_duplicates, "_tile_pairs", generate_pairs_spy)
    rows = [
        (i, f"{prose(1, 100)} {make_numbered_text(100 * i, 100 * i + 20 + i % 9)}")
        for i in range(600)
    ]
    rows += [(600, rows[0][1].replace(" w19", " other")), (601, prose(1, 100)[50:])]
    components_df = find_near_duplicate_components(documents(spark, rows), tile_rows=32)
    assert_same_rows(components_df, brute_force_components(rows))
    assert sum(tile_row_counts) < 10 * len(rows)


def test_skewed_bucket_yields_each_cross_component_pair_once_in_small_tiles(spark):
    bucketed_df = spark.range(1040).selectExpr(
        "7L AS bucket", "greatest(id, 999) AS component_id", "id AS doc_id"
    )
    tiles = defaultdict(list)
    for row in near_duplicates._build_comparison_tiles(bucketed_df, 1024).collect():
        tiles[row.left, row.right].append(row)
    candidate_pairs = [
        (row_a.doc_id, row_b.doc_id)
        for (left, right), rows in tiles.items()
        for row_a, row_b in combinations(sorted(rows, key=lambda row: row.doc_id), 2)
        if {row_a.block, row_b.block} == {left, right}
    ]
    assert sorted(candidate_pairs) == [
        pair for pair in combinations(range(1040), 2) if pair[1] >= 1000
    ]
    assert max(map(len, tiles.values())) < 250


def test_merges_partial_components_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_LINKS_PER_TASK", 4)
    rows = [(7 * i % 12, make_numbered_text(10 * i, 100 + 10 * i)) for i in range(12)]
    assert_same_rows(
        find_near_duplicate_components(documents(spark, rows)),
        brute_force_components(rows),
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a, text_b = prose(1, 80), prose(2, 80)
    expected = [
        (1, text_a),
        (4, text_b),
        (6, None),
        (7, None),
        (None, text_a),
        (None, text_a),
    ]
    duplicates = [(1, text_a), (2, text_a + " x"), (5, text_b)]
    docs = with_conflicting_columns(documents(spark, expected + duplicates))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_query_matches_reference_sql(spark, sample, no_corpus, assert_states):
    for corpus_dir in (sample, no_corpus):
        assert_states(
            NEAR_DUPLICATE_GROUPS, near_duplicate_groups(spark, corpus_dir), corpus_dir
        )
