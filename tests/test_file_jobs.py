"""Test load and enrichment jobs on real text files. All people and addresses are fictional."""

import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from loadquay.cli import main
from loadquay.errors import RefusedInputError, UnreadableInputError
from loadquay.jobs import contacts, enrich, export, load, maintain
from loadquay.sinks.files import read_json_lines
from loadquay.sinks.tables import replace_table
from loadquay.sources.tables import (
    PAYMENT_SCHEMA,
    PEOPLE_SCHEMA,
    READING_SCHEMA,
    register_table_view,
)
from tests.support import (
    assert_rows,
    read_feed_pairs,
    make_dataframe,
    hours_after_start,
    collect_rows,
    read_table_rows,
    write_files,
)

PEOPLE = [
    (3, "Ada", None, "ada@example.com", hours_after_start(1)),
    (1, "Ada", "pilot", None, hours_after_start(2)),
    (2, "Bo", "cook", None, hours_after_start(1)),
    (2, "Bo", "cook", None, hours_after_start(1)),
    (4, None, "ghost", None, hours_after_start(1)),
]


@pytest.fixture
def people(spark, dataset):
    replace_table(make_dataframe(spark, PEOPLE_SCHEMA, PEOPLE), f"{dataset}.people")
    return f"{dataset}.people"


@pytest.fixture
def out(dataset):
    return f"{dataset}.out"


@pytest.fixture
def job_files(tmp_path):
    files = {
        "1.csv": 'name,job\r\nAda,"Pilot, harbour"\r\n\r\nBo\r\n',
        "2.csv": "any\nCy,,x\nBo,",
    }
    return write_files(tmp_path / "jobs", files)


@pytest.fixture
def email_files(tmp_path):
    files = {
        "known.csv": 'name,email\nAda,a@example.com\n"Bo",\n',
        "odd.csv": "name,email\nBo,b@example.com\nada\n",
    }
    return write_files(tmp_path / "emails", files)


def test_plain_load_splits_quoted_values_and_is_idempotent(spark, job_files, out):
    for _ in range(2):
        load.load_plain(spark, job_files, out)
    expected = [("Ada", "Pilot"), ("", None), ("Bo", None), ("Cy", ""), ("Bo", "")]
    assert_rows(spark.table(out), expected)
    with pytest.raises(Exception, match="job is not a valid INTEGER"):
        load.load_plain(spark, job_files, out, "name:STRING,job:INTEGER")
    assert_rows(spark.table(out), expected)


def test_unreadable_input_preserves_existing_table(spark, tmp_path, job_files, out):
    load.load_plain(spark, job_files, out)
    hidden_files_dir = write_files(
        tmp_path / "hidden", {"_jobs.csv": "name,job\nDi,cook\n"}
    )
    (tmp_path / "nothing").mkdir()
    for path in (
        f"{hidden_files_dir}/_jobs.csv",
        f"{hidden_files_dir}/*.csv",
        str(tmp_path / "nothing"),
    ):
        with pytest.raises(UnreadableInputError):
            load.load_plain(spark, path, out)
    assert spark.table(out).count() == 5


@pytest.mark.parametrize(
    "job",
    [
        load.load_plain,
        load.load_csv,
        load.load_whole_files,
        export.dump_records,
        enrich.enrich_first_match,
        enrich.append_email_job_groups,
    ],
)
def test_text_is_scanned_once(spark, large, tmp_path, email_files, people, out, job):
    def get_recent_executions():
        spark._jsc.sc().listenerBus().waitUntilEmpty()
        executions = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(30)
        )
        return {
            (execution := executions.apply(i)).executionId(): execution
            for i in range(executions.size())
        }

    inputs = (
        [email_files, people] if job.__module__ == enrich.__name__ else [email_files]
    )
    last_execution_id = max(get_recent_executions())
    job(spark, *inputs, str(tmp_path / "dump") if job is export.dump_records else out)
    plans = [
        execution.physicalPlanDescription()
        for execution_id, execution in get_recent_executions().items()
        if execution_id > last_execution_id
    ]
    assert sum(plan.count(") Scan text") for plan in plans) == 1
    if job in (load.load_plain, export.dump_records):
        assert not any("Exchange" in plan for plan in plans)


def test_loads_and_enriches_sample_data_from_files(spark, tmp_path, data_dir, out):
    def write_table_as_files(table):
        files = defaultdict(str)
        for row in sorted(
            read_table_rows(data_dir, table), key=lambda row: row["line_no"]
        ):
            files[row["file_name"]] += row["line"] + "\n"
        return write_files(tmp_path / table, files)

    load.load_csv(spark, write_table_as_files("job_lines"), out)
    assert_rows(spark.table(out), read_feed_pairs(data_dir, "job_lines"))

    entries = sorted(
        read_table_rows(data_dir, "people"),
        key=lambda e: (e["loaded_at"], e["entry_id"]),
    )
    first_job_by_name = {entry["name"]: entry["job"] for entry in reversed(entries)}
    lines = (
        row["line"]
        for row in read_table_rows(data_dir, "email_lines")
        if row["line_no"] != 1
    )
    records = ([*line.replace('"', "").split(","), None][:2] for line in lines)
    people_view = register_table_view(spark, data_dir, "people")
    enrich.enrich_first_match(
        spark, write_table_as_files("email_lines"), people_view, out
    )
    assert_rows(
        spark.table(out),
        [(name, first_job_by_name.get(name), email) for name, email in records],
    )


def test_csv_load_quarantines_malformed_lines(spark, job_files, out):
    load.load_csv(spark, job_files, out, "file_name:STRING,line:STRING")
    assert_rows(spark.table(out), [("Ada", "Pilot, harbour"), ("Bo", "")])
    assert_rows(
        spark.table(f"{out}_quarantine"),
        [
            ("1.csv", 3, "expected 2 fields, found 0", ""),
            ("1.csv", 4, "expected 2 fields, found 1", "Bo"),
            ("2.csv", 2, "expected 2 fields, found 3", "Cy,,x"),
        ],
    )


def test_invalid_line_rejects_entire_file(spark, tmp_path, out):
    files = {
        "good": 'h\n"1.25",Ada,pilot\n,Bo,\n',
        "bad": "h\n2,Cy,cook\n1e3,Di,cook\n3,Ed\n",
    }
    input_dir = write_files(tmp_path, files)
    with pytest.raises(RefusedInputError, match="bad, line 3"):
        load.load_whole_files(spark, input_dir, out, strict=True)
    assert not spark.catalog.tableExists(out)
    load.load_whole_files(spark, input_dir, out)
    assert_rows(spark.table(out), [(Decimal("1.25"), "Ada", "pilot"), (None, "Bo", "")])
    assert_rows(
        spark.table(f"{out}_refused"), [("bad", 2, 3, "id is not a valid NUMERIC")]
    )


def test_strict_birth_count_load_fails_on_unknown_state(spark, dataset, out):
    columns = "state string, gender string, year string, name string, number string"
    counts_df = make_dataframe(
        spark, f"{columns}, created_date string", [("XX", "F", "1923", "Ada", "5", "")]
    )
    replace_table(counts_df, f"{dataset}.counts")
    states_df = make_dataframe(
        spark, "state string, state_name string", [("KS", "Kansas")]
    )
    replace_table(states_df, f"{dataset}.states")
    with pytest.raises(Exception, match="no dictionary entry for the key XX"):
        load.load_birth_counts(
            spark, f"{dataset}.counts", f"{dataset}.states", out, strict=True
        )
    assert not spark.catalog.tableExists(out)


def test_enrichment_uses_first_match_even_if_job_is_null(
    spark, email_files, people, out
):
    enrich.enrich_first_match(spark, email_files, people, out)
    assert_rows(
        spark.table(out),
        [
            ("Ada", None, "a@example.com"),
            ("Bo", "cook", ""),
            ("Bo", "cook", "b@example.com"),
            ("ada", None, None),
        ],
    )


def test_in_place_enrichment_overwrites_lookup_table(spark, email_files, people):
    with pytest.raises(RefusedInputError, match='no entry for the name "ada"'):
        enrich.enrich_in_place(spark, email_files, people, strict=True)
    assert_rows(spark.table(people), PEOPLE)
    for _ in range(2):
        enrich.enrich_in_place(spark, email_files, people)
        assert_rows(
            spark.table(people), [("Ada", "pilot", "a@example.com"), ("Bo", "cook", "")]
        )
    assert_rows(spark.table(f"{people}_refused").select("file_name"), [("odd.csv",)])


def test_enrichment_runs_only_after_successful_load(
    spark, job_files, email_files, dataset, out
):
    with pytest.raises(AnalysisException):
        enrich.load_and_enrich(
            spark, f"{job_files}/absent", email_files, f"{dataset}.jobs", out
        )
    assert not spark.catalog.tableExists(out)
    enrich.load_and_enrich(spark, job_files, email_files, f"{dataset}.jobs", out)
    jobs_df = spark.table(out).select("name", "job")
    assert_rows(jobs_df, [("Ada", "Pilot"), ("Bo", ""), ("Bo", ""), ("ada", None)])


def test_rerun_appends_duplicate_groups(spark, email_files, people, out):
    with pytest.raises(RefusedInputError, match="odd.csv, line 3"):
        enrich.append_email_job_groups(spark, email_files, people, out, strict=True)
    for _ in range(2):
        enrich.append_email_job_groups(spark, email_files, people, out)
    groups = [
        ("Ada", ["a@example.com"], [None, "pilot"]),
        ('"Bo"', [""], []),
        ("Bo", [], ["cook", "cook"]),
        (None, [], ["ghost"]),
    ]
    assert_rows(spark.table(out), groups * 2)


def test_group_export_supports_pagination(spark, tmp_path, email_files, people):
    export.dump_groups(spark, email_files, people, str(tmp_path / "dump"), page_size=2)
    schema = "name string, page_no int, emails array<string>, jobs array<string>"
    pages_df = read_json_lines(spark, str(tmp_path / "dump"), schema).filter(
        "name = 'Ada'"
    )
    assert_rows(
        pages_df, [("Ada", 1, ["a@example.com"], [None]), ("Ada", 2, [], ["pilot"])]
    )


def test_contact_merge_uses_first_line_of_oldest_file(
    spark, tmp_path, email_files, out
):
    phones_dir = write_files(
        tmp_path / "phones", {"a": "h\nAda,new\n", "b": "h\nAda,old\nAda,older\n"}
    )
    os.utime(f"{phones_dir}/b", (0, 0))
    addresses_dir = write_files(
        tmp_path / "addresses", {"a": 'h\nCy,"1 Quay, Port"\nDi\n'}
    )
    contacts.merge_contacts(spark, email_files, phones_dir, addresses_dir, out)
    expected = [("Ada", "old", None), ("Bo", None, None), ("Cy", None, "1 Quay, Port")]
    assert_rows(spark.table(out), expected)


def test_first_line_of_headerless_file_is_data(spark, tmp_path, out):
    feed_dir = write_files(tmp_path, {"a": "Ada,x\n"})
    contacts.merge_contacts(spark, feed_dir, feed_dir, feed_dir, out, headerless=True)
    assert_rows(spark.table(out), [("Ada", "x", "x")])


def test_record_export_preserves_quotes_and_nulls(spark, tmp_path, email_files):
    export.dump_records(spark, email_files, str(tmp_path / "dump"))
    assert_rows(
        read_json_lines(spark, str(tmp_path / "dump"), "name string, email string"),
        [
            ("Ada", "a@example.com"),
            ('"Bo"', ""),
            ("Bo", "b@example.com"),
            ("ada", None),
        ],
    )


def test_repeated_job_file_merge_leaves_values_unchanged(spark, job_files, people, out):
    maintain.snapshot_people(spark, people, out)
    for outcome in ("updated", "unchanged"):
        maintain.merge_job_files(spark, job_files, out)
        expected = [("Ada", "Pilot, harbour", None, outcome), ("Bo", "", None, outcome)]
        assert_rows(spark.table(out), expected)


def test_repeated_compaction_preserves_counts(spark, people):
    for _ in range(2):
        maintain.compact_table(spark, people)
        assert_rows(spark.table(people), {(*row, PEOPLE.count(row)) for row in PEOPLE})


def test_upsert_of_older_file_does_not_overwrite_newer_records(spark, tmp_path, out):
    files = {
        "new": "h\n+7,Ada,2,,fixed\nx,Bo,1,,\n",
        "old": "h\n007,Ada,1,,first\n8,Cy,,,\nshort\n",
    }
    input_dir = write_files(tmp_path, files)
    os.utime(f"{input_dir}/old", (0, 0))
    for file_name in ("new", "old", "old"):
        maintain.upsert_files(
            spark, f"{input_dir}/{file_name}", out, PAYMENT_SCHEMA, "payment_id"
        )
    result_df = spark.table(out).select("payment_id", "amount", "memo")
    assert_rows(result_df, [(7, 2.0, "fixed"), (8, 0.0, "")])
    assert_rows(
        spark.table(f"{out}_quarantine").select("line"), [("x,Bo,1,,",), ("short",)]
    )


def test_backfill_is_idempotent(spark, tmp_path, out):
    files = {
        "a": "h\n1,x,1,2024-01-01\n",
        "b": "h\n2,x,1,2024-01-01 23:00:00\n3,x,1,bad\n3,x,1,bad\n",
    }
    input_dir = write_files(tmp_path, files)
    for path in (f"{input_dir}/a", input_dir, input_dir):
        maintain.backfill_files(spark, path, out, READING_SCHEMA, "seen")
    result_df = spark.table(out).selectExpr("id", "string(seen_day)")
    assert_rows(
        result_df, [(1, "2024-01-01"), (2, "2024-01-01"), *[(3, "1970-01-01")] * 2]
    )


def test_same_named_files_in_different_directories_are_distinct(spark, tmp_path, out):
    def make_readings_csv(*ids):
        return "".join(f"{reading_id},x,1,2024-01-01\n" for reading_id in ("id", *ids))

    files = {
        "m/readings.csv": make_readings_csv(1, 2),
        "t/readings.csv": make_readings_csv(3, 4, 5),
    }
    root_dir = write_files(tmp_path / "in", files)
    archive_dir = str(tmp_path / "archive")
    jobs = [
        lambda input_dir: maintain.backfill_files(
            spark, input_dir, out, READING_SCHEMA, "seen"
        ),
        lambda input_dir: maintain.archive_files(spark, input_dir, archive_dir),
    ]
    for job in jobs:
        for input_dir in (f"{root_dir}/m", f"{root_dir}/t", root_dir):
            job(input_dir)
    write_files(tmp_path / "in", {"m/readings.csv": make_readings_csv(1, 9)})
    for job in jobs:
        with pytest.raises(Exception, match="m/readings.csv 3 is already stored"):
            job(root_dir)
    assert_rows(
        spark.table(out).select("id"), [(reading_id,) for reading_id in range(1, 6)]
    )
    assert spark.read.parquet(archive_dir).filter("line_no > 1").count() == 5


def test_cli_runs_jobs(spark, monkeypatch, tmp_path, job_files, out):
    monkeypatch.setattr("loadquay.cli.build_session", lambda name: spark)
    schema_path = tmp_path / "schema.json"
    schema_path.write_text(
        '[{"name": "who", "type": "STRING"}, {"name": "what", "type": "STRING"}]'
    )
    options = [
        "--input-path",
        job_files,
        "--output-table",
        out,
        "--schema",
        str(schema_path),
    ]
    assert main(["load-csv", *options]) == 0
    assert sorted(collect_rows(spark.table(out).select("who"))) == [("Ada",), ("Bo",)]
    assert main(["load-whole-files", *options, "--strict"]) == 1
    assert main(["run-plan", "--name", "absent", "--data-dir", job_files]) == 1


def test_stream_processes_archived_files_exactly_once(
    spark, monkeypatch, tmp_path, job_files, out
):
    monkeypatch.setattr("loadquay.cli.build_session", lambda name: spark)
    archive_options = ["--lines-path", str(tmp_path / "archive")]
    stream_options = ["--output-table", out, "--checkpoint", str(tmp_path / "state")]
    for path in (f"{job_files}/1.csv", job_files):
        assert main(["archive-files", "--input-path", path, *archive_options]) == 0
        assert main(["stream-latest-jobs", *archive_options, *stream_options]) == 0
    result_df = spark.table(out).select("name", "job", "line_count")
    assert_rows(result_df, [("Ada", "Pilot, harbour", 1), ("Bo", "", 1)])
