"""Test sliced windows, as-of joins and interval timelines against plain Python equivalents."""

from itertools import accumulate
from random import Random

import pytest
from pyspark.sql import functions as F

from ledgermill.operators.intervals import least_in_force
from ledgermill.operators.ordering import OrderedGroups, as_of_join, number_rows
from tests.support import in_order, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.mark.parametrize("sliced", ["all groups", "large groups", "no group"])
def test_running_aggregates_carry_across_slices(spark, sliced):
    rng = Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "z"]
    values = [None] * 40 + list(range(-9, 9))
    rows = [(rng.choice(keys), pos, rng.choice(values)) for pos in range(600)]
    expected = []
    for key in set(keys):
        group = [row for row in rows if row[0] == key]
        for row, total in zip(group, accumulate(value or 0 for _, _, value in group)):
            preceding = [
                value for _, pos, value in group if pos < row[1] and value is not None
            ]
            remaining = [
                value for _, pos, value in group if pos >= row[1] and value is not None
            ]
            expected.append(
                (
                    *row,
                    total,
                    max(preceding, default=None),
                    min(remaining, default=None),
                )
            )

    df = spark.createDataFrame(rows, "key string, place int, value int")
    sized_by = {"all groups": None, "large groups": df, "no group": df.limit(0)}[sliced]
    aggregated = (
        OrderedGroups.of(df, ["key"], ["place"], sized_by)
        .running_sum("total", F.col("value"))
        .running_max("highest_before", F.col("value"), include_own=False)
        .following_min("lowest_onward", F.col("value"))
    )
    assert collect_sorted_rows(aggregated.rows) == in_order(expected)


def test_global_row_numbers_have_no_gaps(spark):
    numbered = number_rows(spark.range(5000), [], [-F.col("id")], "row_no")
    assert collect_sorted_rows(numbered) == [
        (value, 5000 - value) for value in range(5000)
    ]


def test_hot_key_is_split_into_balanced_slices(spark):
    df = spark.range(80_000).withColumn("key", F.lit("hot"))
    slice_sizes = OrderedGroups.of(df, ["key"], ["id"]).sliced.groupBy("_slice").count()
    assert max(collect_sorted_rows(slice_sizes, "count")) < (16_000,)


def test_only_groups_exceeding_average_task_size_are_sliced(spark):
    df = spark.range(9000).withColumn("key", F.expr("if(id % 3 = 0, null, id % 1000)"))
    groups = OrderedGroups.of(df, ["key"], ["id"], sized_by=df)
    assert collect_sorted_rows(groups.sliced, "key") == [(None,)] * 3000
    assert groups.whole.count() == 6000
    assert (
        OrderedGroups.of(groups.whole, ["key"], ["id"], sized_by=groups.whole).sliced
        is None
    )


def test_as_of_join_returns_min_rank_of_active_intervals(spark):
    rng = Random(2)
    intervals = []
    for rank in rng.sample(range(300), 300):
        start = rng.choice([None, *range(100)])
        end = rng.choice([None, *[(start or 0) + length for length in range(30)]])
        intervals.append(
            (rng.choice(["hot"] * 30 + list("abcdefgh")), rank, start, end)
        )
    lookups = [
        (key, time)
        for key in ["hot", "unclaimed", *"abcdefgh"]
        for time in range(-1, 131)
    ]

    def get_min_active_rank(key, time):
        active_ranks = [
            rank
            for row_key, rank, start, end in intervals
            if row_key == key
            and (start is None or start <= time)
            and (end is None or time < end)
        ]
        return min(active_ranks, default=None)

    intervals_df = spark.createDataFrame(
        intervals, "key string, rank int, valid_from int, valid_to int"
    )
    lookups_df = spark.createDataFrame(lookups * 2, "key string, time int")
    actual = as_of_join(
        lookups_df, least_in_force(intervals_df, "key", "rank"), "key", "time", "rank"
    )
    assert collect_sorted_rows(actual) == in_order(
        (*lookup, get_min_active_rank(*lookup)) for lookup in lookups * 2
    )
