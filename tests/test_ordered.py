"""Tests for ordered operators against brute force, with and without splitting hot keys into blocks."""

import random
from itertools import groupby

import pytest

from loadquay.operators.cogroup import CogroupInput, cogroup
from loadquay.operators.ordered import (
    as_of_join,
    add_row_number,
    assign_range_blocks,
    compute_value_periods,
)
from loadquay.operators.skew import build_hot_key_predicate
from tests.support import (
    assert_rows,
    make_dataframe,
    max_partition_fraction,
    physical_plan,
)

SCHEMA = "k string, t int, id int, v string"


def generate_rows(seed, count, values=("x", "x", "x", "", None)):
    rng = random.Random(seed)
    keys = ["hot"] * 6 + ["warm", "", None]
    rows = [
        (rng.choice(keys), rng.randrange(12), i, rng.choice(values))
        for i in range(count)
    ]
    return [*rows, (f"single {seed}", 3, count, "x")]


def sort_rows_by_key(rows):
    keys = {row[0] for row in rows}
    return {key: sorted(row[1:] for row in rows if row[0] == key) for key in keys}


def test_row_numbers_are_assigned_per_key(spark, any_size):
    rows = generate_rows(1, 200)
    expected = [
        (k, *row, row_no)
        for k, group in sort_rows_by_key(rows).items()
        for row_no, row in enumerate(group, 1)
    ]
    assert_rows(
        add_row_number(make_dataframe(spark, SCHEMA, rows), "k", ["t", "id"], "no"),
        expected,
    )


@pytest.mark.parametrize("versions", [4, 150])
def test_as_of_join_selects_latest_version_at_or_before_timestamp(
    spark, any_size, versions
):
    history = generate_rows(2, versions) * 2
    probes = [row[:2] for row in generate_rows(3, 200)] + [("hot", None), ("hot", -1)]
    expected = []
    for key, as_of in probes:
        key_history = (
            []
            if key is None or as_of is None
            else sort_rows_by_key(history).get(key, [])
        )
        _, row_id, value = max(
            (row for row in key_history if row[0] <= as_of), default=(None, None, None)
        )
        expected.append((key, as_of, value, row_id))
    left_df = make_dataframe(spark, "k string, at int", probes)
    right_df = make_dataframe(spark, SCHEMA, history)
    assert_rows(
        as_of_join(left_df, right_df, "k", "at", ["t", "id"], ["v", "id"]), expected
    )


@pytest.mark.parametrize("values", [[None], ["x"] * 30 + [None], ["x", "", None]])
def test_periods_may_span_any_number_of_blocks(spark, any_size, values):
    rows = generate_rows(4, 200, values)
    expected = []
    for key, key_rows in sort_rows_by_key(rows).items():
        periods = [
            list(period) for _, period in groupby(key_rows, key=lambda row: row[2])
        ]
        end_times = [period[0][0] for period in periods[1:]] + [None]
        for period_no, (period, end_time) in enumerate(zip(periods, end_times), 1):
            expected.append(
                (key, period_no, period[0][2], period[0][0], end_time, len(period))
            )
    assert_rows(
        compute_value_periods(
            make_dataframe(spark, SCHEMA, rows), "k", "v", ["t", "id"]
        ),
        expected,
    )


def test_hot_key_with_identical_rows_is_spread_across_partitions(spark):
    df = spark.range(0, 100_000, numPartitions=16).selectExpr(
        "'hot' AS k", "id DIV 1000000 AS t"
    )
    numbered_df = add_row_number(df, "k", ["t"], "no")
    assert numbered_df.select("no").distinct().count() == 100_000
    assert max_partition_fraction(numbered_df.filter("no > 0")) < 0.5


def test_all_hot_keys_are_detected_regardless_of_count(spark, large):
    df = spark.range(6_001).selectExpr("id DIV 2 AS k")
    assert_rows(df.filter(~build_hot_key_predicate(df, ["k"])), [(3_000,)])


def test_default_hot_key_threshold_is_relative_to_task_size(spark):
    df = spark.range(4_000_000).selectExpr("IF(id % 2 = 0, -1, id % 80) AS k")
    assert_rows(df.filter(build_hot_key_predicate(df, ["k"])).distinct(), [(-1,)])


def test_hot_key_is_sorted_in_range_blocks(spark):
    df = spark.range(0, 80_000, numPartitions=4).selectExpr(
        "IF(id % 2 = 0, 0, id) AS k", "id"
    )
    inputs = {"down": CogroupInput(df.selectExpr("*", "-id AS t"), "id")}
    assert (
        max_partition_fraction(
            assign_range_blocks(df.filter("k = 0"), "k", ["id"]).filter("id >= 0")
        )
        < 0.25
    )
    grouped_df = cogroup(inputs, "k", ["t"])
    assert "_block" in physical_plan(grouped_df)
    assert_rows(
        grouped_df.filter("k < 2"), [(0, list(range(79_998, -1, -2))), (1, [1])]
    )
