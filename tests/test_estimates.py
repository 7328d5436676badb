"""Test that estimates stay within their documented error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from itertools import combinations

import pytest

from loadquay.plans import joining, values
from loadquay.reports.join_keys import estimate_frequent_names, estimate_name_overlaps
from tests.support import read_feed_pairs, collect_rows, run_select, read_table_rows


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def several_task_groups(monkeypatch):
    monkeypatch.setattr("loadquay.operators.skew._TASKS_PER_GROUP", 2)


def close(estimate, exact, scale=None):
    return abs(estimate - exact) <= max(2, 0.05 * (exact if scale is None else scale))


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    exact_sql = """SELECT table_name, column_name, count(nullif(text, '')),
                      count(DISTINCT nullif(text, '')) FROM cells GROUP BY ALL"""
    estimates = sorted(collect_rows(values.approx_distinct_values(spark, folder)))
    for estimate, exact in zip(
        estimates, sorted(run_select(folder, exact_sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert close(estimate[3], exact[3])


def test_approx_percentiles_are_within_rank_tolerance(spark, folder):
    exact_sql = """SELECT table_name, column_name, list(valid_float ORDER BY valid_float)
               FROM cells WHERE isfinite(valid_float) GROUP BY ALL"""
    values_by_column = {row[:2]: row[2] for row in run_select(folder, exact_sql)}
    estimates = collect_rows(values.approx_float_quantiles(spark, folder))
    assert (
        len({row[:3] for row in estimates})
        == len(estimates)
        == 5 * len(values_by_column)
    )
    for table, column, percentile, count, estimate in estimates:
        sorted_values = values_by_column[table, column]
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        tolerance = count / 100 + 1
        assert count == len(sorted_values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_hot_key_counts_are_within_tolerance(spark, folder):
    counts = dict(
        run_select(folder, "SELECT name, count(*) FROM plain_emails GROUP BY name")
    )
    total = sum(counts.values())
    estimates = dict(collect_rows(joining.approx_hot_names(spark, folder)))
    assert {
        name for name, count in counts.items() if count >= 0.002 * total
    } <= estimates.keys()
    for name, estimate in estimates.items():
        assert counts[name] >= 0.001 * total >= abs(estimate - counts[name])


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, several_task_groups
):
    name_expr = "CASE WHEN id % 500 = 0 THEN 'hot' WHEN id % 1100 = 1 THEN 'mild' ELSE string(id) END"
    ((hot_key, estimate),) = collect_rows(
        estimate_frequent_names(spark.range(500_000).selectExpr(f"{name_expr} name"))
    )
    assert hot_key == "hot" and abs(estimate - 1_000) <= 500


def test_join_key_overlaps_are_within_tolerance(spark, folder):
    feeds = ("address_lines", "email_lines", "job_lines", "phone_lines")
    names = {
        feed: {name for name, _ in read_feed_pairs(folder, feed)} for feed in feeds
    }
    names["people"] = {row["name"] for row in read_table_rows(folder, "people")} - {
        None
    }
    estimates = sorted(collect_rows(joining.approx_join_overlap(spark, folder)))
    assert [row[:2] for row in estimates] == list(combinations(sorted(names), 2))
    for left, right, left_count, right_count, overlap_count in estimates:
        assert close(left_count, len(names[left])) and close(
            right_count, len(names[right])
        )
        assert close(
            overlap_count,
            len(names[left] & names[right]),
            scale=len(names[left] | names[right]),
        )


def test_estimates_overlaps_when_cardinality_exceeds_sketch_capacity(
    spark, several_task_groups
):
    ranges = {"a": (0, 300_000), "b": (200_000, 400_000), "none": (0, 0)}
    name_dfs = {
        key: spark.range(*bounds).selectExpr("string(id) name")
        for key, bounds in ranges.items()
    }
    partial_overlap, empty_overlap, _ = sorted(
        collect_rows(estimate_name_overlaps(name_dfs))
    )
    assert all(map(close, partial_overlap[2:], (300_000, 200_000, 100_000)))
    assert empty_overlap[3:] == (0, 0)
