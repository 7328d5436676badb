"""Tests for report plans, using small synthetic files and hand-computed expected rows."""

from datetime import date

import pytest

from loadquay.plans.catalog import get_all_plans
from tests.odd_tables import BOM, write_tables
from tests.support import assert_rows, make_file_rows, hours_after_start

REGISTRY = [("stock", '{"id": "INTEGER", "note": "STRING"}'), ("broken", '{"id": ')]


@pytest.fixture
def report(spark, tmp_path):
    def run(plan_name, *files, runs=None, **tables):
        manifest = [
            (run_id, name, hours_after_start(0), "b", None)
            for run_id in runs or ()
            for name in runs[run_id]
        ]
        tables = {"schema_registry": REGISTRY, "file_manifest": manifest, **tables}
        landing_rows = [row for rows in files for row in rows]
        return get_all_plans()[plan_name](
            spark, write_tables(tmp_path, {"landing_lines": landing_rows, **tables})
        )

    return run


def test_preflight_aborts_for_unregistered_tables_but_not_missing_files(report):
    runs = {
        1: ["stock_1.csv", "stock_1.csv", "stock_2.csv"],
        2: ["broken.csv", "Stock.csv"],
    }
    result_df = report(
        "ingest_run_preflight", make_file_rows("stock_1.csv", ["id,note"]), runs=runs
    )
    assert_rows(
        result_df, [(1, 2, 0, 1, None, "ready"), (2, 2, 2, 2, "Stock", "abort")]
    )


def test_reports_gaps_between_manifest_and_landing(report):
    files = [make_file_rows(name, ["h", "x"]) for name in ("fine", "twice", "stray")]
    runs = {1: ["fine", "fine", "twice", "lost"], 2: ["twice", "lost"]}
    assert_rows(
        report("manifest_landing_gaps", *files, runs=runs),
        [
            ("lost", "missing", 2, 0),
            ("stray", "unlisted", 0, 2),
            ("twice", "relisted", 2, 2),
        ],
    )


def test_delivery_is_late_only_when_delay_exceeds_one_day(report):
    files = [
        make_file_rows("a_1", ["h", "x"], 0, 24),
        make_file_rows("a_2", ["h"], 23, 47.5),
    ]
    assert_rows(
        report("late_delivery_report", *files, make_file_rows("a_3", ["h"], 24, 23)),
        [
            ("a", date(2024, 1, 1), 2, 1, 3, 1, 88_200),
            ("a", date(2024, 1, 2), 1, 0, 1, 0, -3_600),
        ],
    )


def test_resent_files_match_on_data_line_content_and_order(report):
    result_df = report(
        "find_resent_files",
        make_file_rows("z", ["h", "1", "2"], 0),
        make_file_rows("gaps", ["other header", None, "1", None, "2"], 1),
        make_file_rows("turned", ["h", "2", "1"]),
        make_file_rows("longer", ["h", "1", "2", "2"]),
        *(make_file_rows(name, ["h"]) for name in ("bare", "also bare")),
    )
    assert_rows(result_df, [("gaps", "z", 2)])


def test_target_schemas_end_with_load_timestamp_column(report):
    assert_rows(
        report("resolve_target_schemas", runs={1: ["stock_1", "stock_2", "broken"]}),
        [
            ("stock", 1, "id", "INTEGER", "bigint", "Field id"),
            ("stock", 2, "note", "STRING", "string", "Field note"),
            (
                "stock",
                3,
                "_RAWTIMESTAMP",
                "TIMESTAMP",
                "timestamp",
                "Injected timestamp",
            ),
        ],
    )


def test_proposed_registry_entries_use_oldest_header_and_narrowest_type(report):
    older_file = make_file_rows(
        "new_2", [f"{BOM}a,b,c,d,e", "1,1,2024-1-2,1,", "too,short"], 0
    )
    newer_file = make_file_rows("new_1", ["other", ",1.5,2024-1-3 4:5:6,x,"], 1)
    assert_rows(
        report(
            "propose_registry_entries",
            older_file,
            newer_file,
            make_file_rows("stock", ["id,note"]),
        ),
        [
            ("new", 1, "a", "INTEGER", 1),
            ("new", 2, "b", "FLOAT", 2),
            ("new", 3, "c", "TIMESTAMP", 2),
            ("new", 4, "d", "STRING", 2),
            ("new", 5, "e", "STRING", 0),
        ],
    )


def test_returning_to_previous_job_starts_new_interval(report):
    jobs = [("cook", 1), ("cook", 2), (None, 3), ("cook", 3)]
    people = [
        (i, "Ada", job, None, hours_after_start(hours))
        for i, (job, hours) in enumerate(jobs)
    ]
    people += [people[0], (9, None, "x", None, hours_after_start(0))]
    assert_rows(
        report("job_history_intervals", people=people),
        [
            ("Ada", 1, "cook", hours_after_start(1), hours_after_start(3), 2),
            ("Ada", 2, None, hours_after_start(3), hours_after_start(3), 1),
            ("Ada", 3, "cook", hours_after_start(3), None, 1),
        ],
    )


def test_replace_preview_lists_only_pairs_with_different_counts(report):
    existing_pairs = [("Ada", "cook"), ("Bo", None), ("Cy", "pilot")]
    people = [
        (i, *pair, None, hours_after_start(0)) for i, pair in enumerate(existing_pairs)
    ]
    lines = make_file_rows(
        "jobs", ["h", "Ada,cook", "Bo,", "Cy,pilot", 'Cy,"pilot"', "Di"]
    )
    assert_rows(
        report("preview_replace_diff", people=people, job_lines=lines),
        [
            ("Bo", None, 1, 0, "removed"),
            ("Bo", "", 0, 1, "added"),
            ("Cy", "pilot", 1, 2, "recounted"),
        ],
    )


def test_payments_are_aggregated_by_earliest_job(report):
    people = [
        (2, "Ada", "pilot", None, hours_after_start(0)),
        (1, "Ada", "cook", None, hours_after_start(1)),
    ]
    lines = [
        "h",
        *["1,Ada,1.5,2024-01-31 23:59:59,"] * 2,
        "2,Ada,inf,2024-1-1,",
        "3,ada,x,,",
        "4",
    ]
    assert_rows(
        report(
            "payments_by_job_month",
            make_file_rows("payments.csv", lines),
            people=people,
        ),
        [("pilot", date(2024, 1, 1), 3, 3.0), (None, date(1970, 1, 1), 1, 0.0)],
    )


def test_header_comparison_ignores_case_but_not_whitespace(report):
    headers = [f'{BOM}ID,"note"', "note,id", "7,x", "id, note,id"]
    files = (make_file_rows(f"stock_{i}", [header]) for i, header in enumerate(headers))
    assert_rows(
        report("header_drift_check", *files).drop("table_name"),
        [
            ("stock_0", "same", 0, 0),
            ("stock_1", "reordered", 0, 0),
            ("stock_2", "absent", 2, 2),
            ("stock_3", "changed", 1, 1),
        ],
    )


def test_fields_bind_to_first_matching_header_column(report):
    result_df = report(
        "bind_fields_by_header",
        make_file_rows("stock_1", ["NOTE,x,id,id", "a,b,,d", "a,b"]),
        make_file_rows("stock_2", ["id", "7"]),
        make_file_rows("stock_3", ["x,y", "1,2"]),
    )
    assert_rows(
        result_df,
        [("stock_1", 2, "stock", ["", "a"]), ("stock_2", 2, "stock", ["7", None])],
    )


def test_repairs_record_only_when_next_line_closes_quote(report):
    lines = [
        "h",
        '1,"cut',
        'here"',
        '2,"cut',
        None,
        'after a gap"',
        '3,"cut',
        '4,fine"',
    ]
    result_df = report("repair_broken_records", make_file_rows("stock", lines))
    assert_rows(result_df, [("stock", 2, "stock", '1,"cut\nhere"')])


def test_reconciliation_counts_each_line_in_one_category(report):
    stock_file = make_file_rows("stock_1", ["h", "1,a", ",", "x,a", " ,a", "1", ""])
    other_files = make_file_rows("stock_2", ["h"]), make_file_rows("broken", ["h", "x"])
    result_df = report("ingest_reconciliation", stock_file, *other_files)
    assert_rows(
        result_df.drop("table_name"),
        [
            ("stock_1", 6, 2, 2, 2, 0),
            ("stock_2", 0, 0, 0, 0, 0),
            ("broken", 1, 0, 0, 0, 1),
        ],
    )


def test_empty_and_invalid_values_are_counted_separately(report):
    registry = [("t", '{"n": "INTEGER", "flag": "BOOLEAN"}')]
    lines = make_file_rows("t", ["h", "0,true", ",", " ,", "1.0,1", "malformed"])
    assert_rows(
        report("coercion_report", lines, schema_registry=registry),
        [("t", "n", "INTEGER", 4, 1, 2), ("t", "flag", "BOOLEAN", 4, 2, 2)],
    )
