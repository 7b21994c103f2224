"""Tests for surrogate keys, ranking and running totals against plain Python reference results."""

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from milepost.operators.numbering import with_surrogate_key
from milepost.operators.ranking import first_per_key, top_per_key
from milepost.operators.running import with_running_aggregate
from tests.support.comparison import assert_same_rows
from tests.support.inspection import get_query_plan
from tests.support.rows import make_df


@pytest.mark.usefixtures("many_tasks")
def test_surrogate_keys_are_consecutive_in_code_point_order_regardless_of_input_order():
    names = [None, *sorted(["", "Z", "a", "～", "\U0001f6a7", *map(str, range(500))])]
    for seed in (1, 2):
        shuffled_df = make_df(
            ((name,) for name in random.Random(seed).sample(names, len(names))),
            "name string",
        )
        keyed_df = with_surrogate_key(shuffled_df, ["name"], "id", after=10)

        assert_same_rows(keyed_df.collect(), enumerate(names, start=11))
        assert len(keyed_df.inputFiles()) > 1


def test_surrogate_key_handles_empty_input():
    assert (
        with_surrogate_key(make_df([], "name string"), ["name"], "id").collect() == []
    )


def test_first_per_key_preserves_entire_row():
    df = make_df(
        [("a", 2, "x"), ("a", 1, None), (None, 4, "y"), (None, 3, "z")],
        "key string, turn int, value string",
    )
    assert_same_rows(
        first_per_key(df, ["key"], ["turn"]).collect(), [("a", 1, None), (None, 3, "z")]
    )


def test_top_per_key_applies_limit_before_shuffle(spark):
    top_df = top_per_key(
        spark.range(1000).withColumn("key", col("id") % 2), ["key"], [desc("id")], 2
    )

    assert "row_number(), 2, Partial" in get_query_plan(top_df)
    assert_same_rows(
        top_df.collect(), [(999, 1, 1), (997, 1, 2), (998, 0, 1), (996, 0, 2)]
    )


@pytest.mark.parametrize("include_current", [True, False])
def test_running_totals_carry_over_across_buckets(include_current):
    rng, expected = random.Random(3), []
    for key in ("a", None):
        timestamps, values = sorted(rng.sample(range(-500, 500), 80)), rng.choices(
            range(-9, 10), k=80
        )
        totals = list(accumulate(values))
        running_totals = totals if include_current else [None, *totals]
        expected += [
            (key, ts // 20, ts, *rest)
            for ts, *rest in zip(timestamps, values, running_totals)
        ]

    df = make_df(
        (row[:-1] for row in expected), "key string, slab int, moment int, value bigint"
    )
    result_df = with_running_aggregate(
        df, "total", F.sum, "value", ["key"], "slab", ["moment"], include_current
    )
    assert_same_rows(result_df.collect(), expected)
