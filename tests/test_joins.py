"""Tests for first-match joins, lookups, merges and cogroups."""

from functools import partial

import pytest
from pyspark.sql import functions as F

from loadquay.errors import SchemaMismatchError
from loadquay.operators.cogroup import (
    CogroupInput,
    cogroup,
    cogroup_pages,
    key_by,
    unnest_first,
)
from loadquay.operators.joins import (
    apply_changes,
    left_join_first,
    lookup,
    merge_feeds,
    deduplicate_by_key,
)
from loadquay.operators.skew import balanced_join
from tests.support import (
    assert_rows,
    make_dataframe,
    max_partition_fraction,
    physical_plan,
    collect_rows,
    settings,
)

FIRST_MATCHES = [
    ("a", "R1", 1),
    ("a", "R1", 1),
    ("b", None, 3),
    ("c", "L4", None),
    (None, "R5", 5),
]


@pytest.fixture
def left(spark):
    rows = [("a", "L1"), ("a", "L2"), ("b", "L3"), ("c", "L4"), (None, "L5")]
    return make_dataframe(spark, "k string, v string", rows)


@pytest.fixture
def right(spark):
    rows = [
        ("a", 2, "R2"),
        ("a", 1, "R1"),
        ("b", 3, None),
        ("d", 4, "R4"),
        (None, 5, "R5"),
    ]
    return make_dataframe(spark, "k string, o int, v string", rows)


def test_first_match_overwrites_shared_columns(left, right, any_size):
    assert_rows(left_join_first(left, right, "k", ["o"]), FIRST_MATCHES)


@pytest.mark.parametrize("group", [cogroup, partial(cogroup_pages, page_size=1)])
def test_unnested_cogroup_equals_first_match_join(left, right, group):
    inputs = {
        "own": CogroupInput(left, F.struct("k", "v")),
        "other": CogroupInput(right, F.struct("k", "o", "v")),
    }
    assert_rows(unnest_first(group(inputs, "k"), "k", "own", "other"), FIRST_MATCHES)


def test_deduplicate_by_key_breaks_ties_and_prefers_non_nulls(spark):
    df = make_dataframe(
        spark, "k int, o int, v string", [(1, 1, "b"), (1, 1, "a"), (1, None, "c")]
    )
    assert_rows(deduplicate_by_key(df, ["k"], ["o"]), [(1, 1, "a")])
    assert_rows(deduplicate_by_key(df, ["k"], ["o"], last=True), [(1, 1, "b")])
    assert "row_number(), 1, Partial" in physical_plan(
        deduplicate_by_key(df, ["k"], ["o"])
    )


def test_lookup_raises_on_missing_key_only_when_strict(left, right):
    with pytest.raises(Exception, match="no dictionary entry for the key c"):
        lookup(left, right, "k", "v").count()
    assert lookup(left.filter("k != 'c'"), right, "k", "v").count() == 3
    non_strict_df = lookup(left, right, "k", "v", ["o"], last=True, strict=False)
    assert_rows(
        non_strict_df,
        [("a", "R2"), ("a", "R2"), ("b", None), ("c", None), (None, "R5")],
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", ["L1", "L1", "L2", "L2", "L3", "L5"]),
        ("left", ["L1", "L1", "L2", "L2", "L3", "L4", "L5"]),
        ("semi", ["L1", "L2", "L3", "L5"]),
        ("anti", ["L4"]),
    ],
)
def test_salting_preserves_join_results(left, right, any_size, how, expected):
    joined_df = balanced_join(left, right.drop("v"), ["k"], how)
    assert_rows(joined_df.select("v"), [(value,) for value in expected])


def test_only_a_small_side_is_broadcast(spark):
    small_df = spark.range(10).toDF("k")
    assert "Broadcast" in physical_plan(
        balanced_join(small_df, spark.range(10).toDF("k"), ["k"])
    )
    huge_df = spark.range(10**9).selectExpr("id AS k", "id AS v")
    large_df = spark.range(2 * 10**6).toDF("k")
    assert "Broadcast" not in physical_plan(balanced_join(large_df, huge_df, ["k"]))


@pytest.mark.parametrize(
    ("how", "count"), [("left", 4), ("inner", 3), ("semi", 3), ("anti", 1)]
)
def test_small_batch_prefilters_large_table_before_shuffle(spark, how, count):
    batch_df = make_dataframe(spark, "k bigint", [(1,), (1,), (-1,), (None,)])
    large_df = spark.range(2 * 10**6).selectExpr("nullif(id, 0) AS k", "id AS v")
    joined_df = balanced_join(batch_df, large_df, ["k"], how)
    assert "LeftSemi, BuildRight" in physical_plan(joined_df)
    assert len(collect_rows(joined_df)) == count


def test_balanced_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(200_000).selectExpr("IF(id % 2 = 0, 0, id) AS k", "id")
    lookup_df = spark.range(200_000).selectExpr("id AS k", "id AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert max_partition_fraction(skewed_df.join(lookup_df, "k", "left")) > 0.5
        assert max_partition_fraction(balanced_join(skewed_df, lookup_df, ["k"])) < 0.35


def test_join_key_types_must_match(spark, left):
    with pytest.raises(SchemaMismatchError):
        balanced_join(left, spark.range(1).toDF("k"), ["k"])


def test_cogroup_returns_complete_sorted_arrays_with_one_shuffle(left, right):
    grouped_df = cogroup(
        {
            "a": CogroupInput(left, "v"),
            "b": CogroupInput(right, "v"),
            "c": CogroupInput(right, "o"),
        },
        "k",
    )
    assert physical_plan(grouped_df).count("Exchange") == 1
    assert_rows(
        grouped_df,
        [
            ("a", ["L1", "L2"], ["R1", "R2"], [1, 2]),
            ("b", ["L3"], [None], [3]),
            ("c", ["L4"], [], []),
            ("d", [], ["R4"], [4]),
            (None, ["L5"], ["R5"], [5]),
        ],
    )


def test_cogroup_pages_respects_page_size_and_preserves_all_values(spark, any_size):
    df = spark.range(25).selectExpr("'hot' AS k", "id")
    inputs = {"a": CogroupInput(df, "id"), "b": CogroupInput(df.filter("id < 7"), "id")}
    pages = sorted(collect_rows(cogroup_pages(inputs, "k", page_size=10)))
    assert [(page_no, len(a + b)) for _, page_no, a, b in pages] == [
        (1, 10),
        (2, 10),
        (3, 10),
        (4, 2),
    ]
    assert [value for page in pages for value in page[2]] == list(range(25))
    assert [value for page in pages for value in page[3]] == list(range(7))


def test_key_by_keeps_whole_records(left):
    assert collect_rows(key_by(left, "k")) == [
        (k, (k, v)) for k, v in collect_rows(left)
    ]
    assert collect_rows(key_by(left, "absent", required=False)) == [
        (None, row) for row in collect_rows(left)
    ]
    with pytest.raises(Exception, match="absent"):
        key_by(left, "absent")


def test_feeds_are_merged_column_by_column(spark):
    phones_df = make_dataframe(
        spark, "k string, o int, phone string", [("a", 2, "late"), ("a", 1, "")]
    )
    jobs_df = make_dataframe(
        spark, "k string, o int, job string", [("a", 0, "cook"), ("b", 9, "smith")]
    )
    merged_df = merge_feeds([phones_df, jobs_df], "k", ["phone", "job"], ["o"])
    assert_rows(merged_df, [("a", "", "cook"), ("b", None, "smith")])


def test_apply_changes_upserts_supplied_columns_and_preserves_others(spark):
    existing_rows = [("a", None, "1"), ("b", "x", "2"), ("c", "x", "3")]
    target_df = make_dataframe(
        spark, "k string, job string, email string", existing_rows
    )
    changes_df = make_dataframe(
        spark, "k string, job string", [("a", ""), ("b", "x"), ("d", None)]
    )
    assert_rows(
        apply_changes(target_df, changes_df, "k"),
        [
            ("a", "", "1", "updated"),
            ("b", "x", "2", "unchanged"),
            ("c", "x", "3", "kept"),
            ("d", None, None, "inserted"),
        ],
    )
