"""Test order-dependent operators and skewed joins on groups that span many partitions."""

import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, rows_of
from trendlearn.operators import ordering, skew

pytestmark = pytest.mark.usefixtures("every_size_is_large")


def make_rows():
    rng = random.Random(0)
    keys = (
        ["hot"] * 700 + ["warm"] * 100 + [f"k{rng.randrange(200)}" for _ in range(400)]
    )
    timestamps = rng.sample(range(-(10**15), 10**15), len(keys))
    return [
        (key, ts, rng.choice([7, 7, rng.randrange(999)]))
        for key, ts in zip(keys, timestamps)
    ]


ROWS = make_rows()
GROUPS = defaultdict(list)
for row in sorted(ROWS):
    GROUPS[row[0]].append(row)


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "key string, at bigint, value bigint")


def test_rows_are_numbered_across_partitions(rows):
    ordered = sorted(ROWS, key=lambda row: (-row[2], row[1]))
    expected = [(*row, position) for position, row in enumerate(ordered, 1)]
    assert_same_rows(
        rows_of(ordering.with_global_row_number(rows, [F.desc("value"), "at"])),
        expected,
    )


def test_rows_are_numbered_within_groups(rows):
    expected = [
        (*row, position)
        for group in GROUPS.values()
        for position, row in enumerate(group, 1)
    ]
    assert_same_rows(
        rows_of(ordering.with_group_row_number(rows, ["key"], ["at"])), expected
    )


@pytest.mark.parametrize("most_hot_keys", [1, 100])
def test_previous_value_is_correct_across_partitions(rows, monkeypatch, most_hot_keys):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", most_hot_keys)
    expected = [
        (*row, i + 1, group[i - 1][2] if i else None)
        for group in GROUPS.values()
        for i, row in enumerate(group)
    ]
    assert_same_rows(
        rows_of(ordering.with_previous_value(rows, ["key"], ["at"], "value")), expected
    )


def test_collected_series_are_complete_and_ordered(rows):
    expected = [(key, [value for *_, value in group]) for key, group in GROUPS.items()]
    assert_same_rows(
        rows_of(ordering.collect_series(rows, ["key"], "at", "value")), expected
    )


def test_chunks_are_bounded_and_concatenate_to_full_series(rows):
    expected = [
        (key, start // 30 + 1, [value for *_, value in group[start : start + 30]])
        for key, group in GROUPS.items()
        for start in range(0, len(group), 30)
    ]
    assert_same_rows(
        rows_of(ordering.collect_series_chunks(rows, ["key"], "at", "value", 30)),
        expected,
    )


@pytest.mark.parametrize("column, place", [("at", 1), ("value", 2)])
def test_medians_are_exact(rows, column, place):
    distribution_df = ordering.value_distribution(rows, ["key"], column)
    expected = [
        (key, float(statistics.median(row[place] for row in group)))
        for key, group in GROUPS.items()
    ]
    assert_same_rows(
        rows_of(distribution_df.groupBy("key").agg(ordering.median(column))), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_standard_join(spark, rows, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("k3", 2), ("absent", 3)], "key string, found int"
    )
    joined_df = skew.join_lookup(rows, lookup_df, ["key"], how)
    assert_same_rows(rows_of(joined_df), rows_of(rows.join(lookup_df, ["key"], how)))


def test_hot_key_is_spread_across_partitions(rows):
    lookup_df = rows.select("key").distinct()
    for result_df in (
        ordering.with_group_row_number(rows, ["key"], ["at"]),
        ordering.with_previous_value(rows, ["key"], ["at"], "value"),
        ordering.value_distribution(rows, ["key"], "at"),
        skew.join_lookup(rows.repartition(8), lookup_df, ["key"], "inner"),
    ):
        result_rows = result_df.withColumn("task", F.spark_partition_id()).collect()
        hot_rows_per_partition = Counter(
            row["task"] for row in result_rows if row["key"] == "hot"
        )
        assert max(hot_rows_per_partition.values()) < 0.7 * len(GROUPS["hot"])


def test_empty_input_returns_empty_output(rows):
    empty_df = rows.where("value < 0")
    assert ordering.with_global_row_number(empty_df, ["at"]).collect() == []
    assert ordering.with_group_row_number(empty_df, ["key"], ["at"]).collect() == []
    assert ordering.value_distribution(empty_df, ["key"], "value").collect() == []
