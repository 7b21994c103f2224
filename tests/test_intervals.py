"""Tests that compare the interval operators with brute-force reference implementations."""

import random

import pytest

from milepost.operators.intervals import (
    lookup_as_of,
    min_over_covering_intervals,
    merge_intervals,
)
from tests.support.comparison import assert_same_rows
from tests.support.rows import make_df

KEYED_TIMESTAMPS = [(key, ts) for key in "ab" for ts in range(-320, 320)]


def generate_random_intervals(lengths: list[int]) -> list[tuple[str, int, int, int]]:
    rng = random.Random(1)
    starts = rng.choices(range(-300, 300), k=200)
    return [
        (rng.choice("aab"), start, start + rng.choice(lengths), rng.randrange(99))
        for start in starts
    ]


@pytest.mark.parametrize("gap", [0, 3, 12])
def test_intervals_are_merged_across_multiple_time_buckets(gap):
    intervals = generate_random_intervals([0, 1, 2, 4] * 8 + [55])
    expected = []
    for key, start, end, n in sorted(intervals):
        if expected and expected[-1][0] == key and start <= expected[-1][2] + gap:
            expected[-1][2:] = max(expected[-1][2], end), expected[-1][3] + n
        else:
            expected.append([key, start, end, n])

    intervals_df = make_df(intervals, "key string, start bigint, end bigint, n bigint")
    assert_same_rows(
        merge_intervals(intervals_df, ["key"], ["n"], gap, slab_width=10).collect(),
        expected,
    )


def test_min_over_covering_intervals_matches_brute_force():
    intervals = generate_random_intervals([0, 1, 2, 7, 8, 15, 19])
    expected = []
    for key, ts in KEYED_TIMESTAMPS:
        if covering_values := [
            value
            for interval_key, start, end, value in intervals
            if interval_key == key and start <= ts <= end
        ]:
            expected.append((key, ts, min(covering_values)))

    intervals_df = make_df(
        intervals, "key string, start bigint, end bigint, value bigint"
    )
    result_df = min_over_covering_intervals(
        make_df(KEYED_TIMESTAMPS, "key string, moment bigint"),
        intervals_df,
        ["key"],
        longest=20,
    )
    assert_same_rows(result_df.collect(), expected)


@pytest.mark.parametrize("max_age", [4, 25])
def test_lookup_as_of_skips_nulls_and_stale_entries(max_age):
    rng, expected = random.Random(2), []
    history = [
        (*keyed_ts, rng.choice([None, rng.randrange(99)]))
        for keyed_ts in rng.sample(KEYED_TIMESTAMPS, 150)
    ]
    for key, ts in KEYED_TIMESTAMPS:
        non_null_entries = [
            (entry_ts, value)
            for entry_key, entry_ts, value in history
            if entry_key == key and value is not None
        ]
        latest = max(
            (entry for entry in non_null_entries if 0 <= ts - entry[0] <= max_age),
            default=(None, None),
        )
        expected.append((key, ts, *latest))

    lookups_df = make_df(KEYED_TIMESTAMPS * 2, "key string, moment bigint")
    history_df = make_df(history, "key string, moment bigint, reading bigint")
    result_df = lookup_as_of(
        lookups_df, history_df, ["key"], ["reading"], max_age, slab_width=10
    )
    assert_same_rows(result_df.select("key", "moment", "reading.*").collect(), expected)
