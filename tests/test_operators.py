"""Tests comparing the generic operators with brute-force Python implementations."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime, timedelta
from itertools import groupby, pairwise
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.building import make_dataframe
from tests.comparing import as_tuples, assert_same_rows
from visitflow.operators.asof import get_daily_max, latest_in_lookback
from visitflow.operators.graphs import find_ancestors, connected_components
from visitflow.operators.intervals import filter_by_nearby_event, merge_intervals
from visitflow.operators.keyed import sample_per_group
from visitflow.operators.series import build_date_spine, count_rolling_distinct
from visitflow.operators.versions import build_change_history
from visitflow.periods import Lookback, Period
from visitflow.session import changed_settings

KEYS = st.sampled_from(["a", "a", "b", None])


def day(offset: int) -> date:
    return date(2026, 1, 1) + timedelta(offset)


def timestamp_at_hour(offset: int) -> datetime:
    return datetime(2026, 1, 1) + timedelta(hours=offset)


@given(st.lists(st.tuples(KEYS, st.integers(0, 90), st.integers(0, 3)), min_size=30))
def test_asof_lookup_returns_latest_row_in_lookback_window(spark, rows):
    df = make_dataframe(
        spark, [(k, day(d), v) for k, d, v in rows], "key string, day date, value int"
    )
    result_df = get_daily_max(df, ["key"], "day", "value").select(
        "key",
        "day",
        latest_in_lookback(["key"], "day", "value", Lookback(3, 7)).alias("prior"),
    )

    def find_prior(key, as_of):
        candidates = [
            (day(d), v) for k, d, v in rows if k == key and 3 <= as_of - d <= 7
        ]
        return max(candidates, default=(None, None))

    expected = {(key, day(as_of), *find_prior(key, as_of)) for key, as_of, _ in rows}
    assert_same_rows(
        result_df.selectExpr("key", "day", "prior.day AS was", "prior.value"),
        [*expected],
    )


@given(
    st.lists(
        st.tuples(KEYS, st.integers(-9, 25), st.none() | st.integers(0, 4)), min_size=40
    )
)
def test_rolling_distinct_counts_are_exact(spark, rows):
    events_df = make_dataframe(
        spark, [(k, day(d), i) for k, d, i in rows], "key string, day date, item int"
    )
    groups_df = make_dataframe(spark, [("a",), ("unseen",)], "key string")

    def count_distinct(key, start, end):
        return len({i for k, d, i in rows if k == key and start <= d <= end} - {None})

    assert_same_rows(
        count_rolling_distinct(
            events_df, groups_df, "day", "item", Period(day(0), day(20)), span=5
        ),
        [
            (key, day(d), count_distinct(key, d, d), count_distinct(key, d - 4, d))
            for key in ("a", "unseen")
            for d in range(21)
        ],
    )


def test_date_spine_has_each_date_once_and_is_empty_for_reversed_range(spark):
    spine_df = build_date_spine(spark, Period(day(0), day(399)), "d")
    assert as_tuples(spine_df) == [(day(offset),) for offset in range(400)]
    assert build_date_spine(spark, Period(day(1), day(0)), "d").isEmpty()


@given(st.lists(st.tuples(KEYS, st.integers(0, 120)), min_size=10, max_size=25))
def test_nearby_event_filter_bounds_are_inclusive(spark, events):
    schema = "key string, at timestamp_ntz"
    probes = [
        (key, timestamp_at_hour(h)) for key in ("a", "b", None) for h in range(-5, 126)
    ]
    matches = {
        (key, timestamp_at_hour(h + offset))
        for key, h in events
        if key
        for offset in range(-3, 4)
    }
    events_df = make_dataframe(
        spark, [(key, timestamp_at_hour(h)) for key, h in events], schema
    )
    for keep_matched in (True, False):
        filtered_df = filter_by_nearby_event(
            make_dataframe(spark, probes, schema),
            events_df,
            ["key"],
            "at",
            timedelta(hours=3),
            keep_matched,
        )
        assert_same_rows(
            filtered_df,
            [probe for probe in probes if (probe in matches) == keep_matched],
        )


@given(st.lists(st.integers(0, 150), min_size=30, max_size=60))
def test_incremental_interval_merge_matches_full_merge(spark, hours):
    def make_events(event_hours):
        schema = "key int, start timestamp_ntz, end timestamp_ntz, events bigint"
        return make_dataframe(
            spark,
            [(0, timestamp_at_hour(h), timestamp_at_hour(h), 1) for h in event_hours],
            schema,
        )

    def merge(intervals_df):
        return merge_intervals(
            intervals_df, ["key"], "start", "end", timedelta(hours=4)
        )

    sessions = []
    for h in sorted(hours):
        if not sessions or h - sessions[-1][-1] > 4:
            sessions.append([])
        sessions[-1].append(h)
    expected = [
        (0, timestamp_at_hour(session[0]), timestamp_at_hour(session[-1]), len(session))
        for session in sessions
    ]
    assert_same_rows(merge(make_events(hours)), expected)
    assert_same_rows(
        merge(merge(make_events(hours[:20])).union(make_events(hours[20:]))), expected
    )


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_versions_are_numbered_across_partitions_of_skewed_key(spark, slices):
    rng = Random(slices)
    changelog = [
        (rng.choice("aaaabc"), n // 3, n, int(rng.random() < 0.15)) for n in range(150)
    ]
    expected = []
    for key in "abc":
        runs = groupby(
            (row for row in changelog if row[0] == key), key=lambda row: row[3]
        )
        versions = [next(run) for _, run in runs]
        end_times = [row[1] for row in versions[1:]] + [None]
        expected += [(*row, n + 1, end_times[n]) for n, row in enumerate(versions)]

    df = make_dataframe(
        spark,
        rng.sample(changelog, len(changelog)),
        "key string, at int, id int, value int",
    )
    no_coalesce_conf = {
        "spark.sql.shuffle.partitions": str(slices),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, no_coalesce_conf):
        assert_same_rows(
            build_change_history(df, ["key"], ["at", "id"], ["value"]), expected
        )


def test_connected_components_handles_long_paths_stars_and_cycles(spark):
    nodes = Random(0).sample(range(400), 400)
    path = nodes[:120]
    star = nodes[120:390]
    cycle = nodes[390:]
    star_edges = [(max(star), node) for node in star]
    edges = [*pairwise(path), *star_edges, *pairwise(cycle + cycle), (999, 999)]
    assert_same_rows(
        connected_components(make_dataframe(spark, edges, "a int, b int")),
        [
            (node, min(component))
            for component in (path, star, cycle)
            for node in component
        ],
    )


def test_find_ancestors_follows_long_paths_and_terminates_on_cycles(spark):
    parents = {node: node + 1 for node in range(30)} | {
        30: 19,
        40: 40,
        41: 40,
        42: None,
        43: 777,
    }
    expected = []
    for start_node in parents:
        path = [start_node]
        while parents[path[-1]] in parents and parents[path[-1]] not in path:
            path.append(parents[path[-1]])
        expected += [
            (start_node, ancestor, depth) for depth, ancestor in enumerate(path)
        ]
    nodes_df = make_dataframe(spark, list(parents.items()), "node int, parent int")
    assert_same_rows(find_ancestors(nodes_df, "node", "parent"), expected)


def test_sampling_is_uniform_and_depends_on_seed_but_not_row_order(spark):
    df = spark.range(10_003).selectExpr("id", "id >= 10000 AS rare")

    def draw_sample(source_df, seed):
        return set(as_tuples(sample_per_group(source_df, ["rare"], ["id"], 1000, seed)))

    sampled = draw_sample(df, 0)
    assert Counter(is_rare for _, is_rare in sampled) == {False: 1000, True: 3}
    assert 450 < sum(row_id < 5000 for row_id, _ in sampled) < 550
    assert draw_sample(df.repartition(5), 0) == sampled
    assert len(draw_sample(df, 1) & sampled) < 200
