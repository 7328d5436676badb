"""Tests for each plan against its reference SQL, or Python where SQL cannot express the result."""

import json
import re
from datetime import datetime
from pathlib import Path

import pytest

from loadquay.plans.catalog import get_all_plans
from loadquay.plans.statements import load_statements
from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_csv_line,
    collect_rows,
    run_select,
    read_table_rows,
)

PLANS = get_all_plans()
STATEMENTS = load_statements()


@pytest.mark.parametrize("plan", STATEMENTS)
def test_plan_matches_sql(spark, data_dir, plan):
    assert_matches_sql(PLANS[plan](spark, data_dir), data_dir, STATEMENTS[plan])


# The streaming tests cover the streaming plans on the edge-case tables.
@pytest.mark.parametrize(
    "plan", [plan for plan in STATEMENTS if not plan.startswith("stream_")]
)
def test_plan_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, odd_dir, large, plan
):
    assert_matches_sql(PLANS[plan](spark, odd_dir), odd_dir, STATEMENTS[plan])


@pytest.mark.parametrize(
    "plan",
    [
        "backfill_late_partitions",
        "hot_join_keys",
        "ingest_resume_after_stop",
        "join_coverage_report",
        "stream_ingest_landing",
        "stream_upsert_latest_job",
        "upsert_payments_by_id",
    ],
)
def test_plan_matches_sql_on_empty_tables(spark, empty_dir, plan):
    assert_matches_sql(PLANS[plan](spark, empty_dir), empty_dir, STATEMENTS[plan])


def test_every_plan_is_documented():
    guide = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert set(re.findall(r"^### (\w+)$", guide, re.MULTILINE)) == PLANS.keys()


def test_audited_and_keyed_entries_round_trip(spark, odd_dir):
    entries = read_table_rows(odd_dir, "people")
    assert_rows(
        PLANS["key_people_by_name"](spark, odd_dir), [(e["name"], e) for e in entries]
    )
    audit_rows = sorted(collect_rows(PLANS["inspect_rows"](spark, odd_dir)))
    entries.sort(key=lambda entry: entry["entry_id"])
    for entry, (entry_id, contents, _, job) in zip(entries, audit_rows, strict=True):
        parsed = json.loads(contents)
        parsed["loaded_at"] = datetime.strptime(
            parsed["loaded_at"], "%Y-%m-%dT%H:%M:%S.%f%z"
        )
        assert (entry_id, parsed, job) == (entry["entry_id"], entry, entry["job"])


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_salvages_lines_with_trailing_commas_or_tab_delimiters(spark, request, folder):
    folder = request.getfixturevalue(folder)
    malformed_sql = """SELECT file_name, line_no, table_name, len(names), line
                   FROM landed WHERE len(fields) <> len(names)"""
    expected = []
    for *location, field_count, line in run_select(folder, malformed_sql):
        fields = read_csv_line(line)
        tab_fields = read_csv_line(line.replace("\t", ","))
        if len(fields) > field_count and not any(fields[field_count:]):
            expected.append((*location, "trailing_commas", fields[:field_count]))
        elif len(tab_fields) == field_count:
            expected.append((*location, "tab_separated", tab_fields))
    assert {row[3] for row in expected} == {"trailing_commas", "tab_separated"}
    assert_rows(PLANS["salvage_malformed_lines"](spark, folder), expected)
