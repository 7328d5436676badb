"""Tests for registry-driven ingestion and recovery at each step. Malformed lines are synthetic."""

import gzip
import json
from contextlib import contextmanager
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from loadquay.errors import SchemaMismatchError, UnregisteredTableError
from loadquay.jobs import batches, ingest, replay, resume
from loadquay.jobs.targets import TargetTable, catalog_name
from loadquay.names import generate_unique_name
from loadquay.schema import parse_schema
from loadquay.sinks.incremental import BATCH_COLUMN
from loadquay.sources.lines import LINE_SCHEMA
from loadquay.streaming.landing import stream_ingest
from loadquay.streaming.runner import StreamOptions
from tests.support import (
    EPOCH,
    make_arrow_table,
    assert_rows,
    make_file_rows,
    make_dataframe,
    make_registry,
    settings,
    write_files,
)

FILES = {
    "orders_1.csv": 'id,seen\n1,2024-03-05 06:07:08 UTC\n"x",\n3\n',
    "orders.csv": "header\n+4,3/5/2024\n",
    "a.b.csv": "note\nhello\n",
    "stray_1.csv": "h\nx\n",
}
LOADED_AT = datetime(2024, 4, 1, 6, 30, 15)


def register_view(df):
    name = generate_unique_name("view")
    df.createTempView(name)
    return name


def make_registry_view(spark, **tables):
    return register_view(
        make_registry(
            spark, {name: json.dumps(entry) for name, entry in tables.items()}
        )
    )


@contextmanager
def stopped_at(module, step, calls):
    """Patch ``step`` to fail after ``calls`` calls and expect the block to raise InterruptedError."""
    allowed_calls = iter(range(calls))
    original_step = getattr(module, step)

    def interrupting_step(*args, **kwargs):
        if next(allowed_calls, None) is None:
            raise InterruptedError
        original_step(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(module, step, interrupting_step)
        yield


@pytest.fixture
def registry(spark):
    entries = {
        "orders": '{"id": "INTEGER", "seen": "TIMESTAMP"}',
        "a.b": '{"note": "STRING"}',
    }
    return register_view(make_registry(spark, entries))


@pytest.fixture
def manifest(spark, tmp_path):
    runs = {
        1: ["orders_1.csv", "orders_1.csv", "a.b.csv", "orders_never.csv"],
        2: ["orders_1.csv"],
        3: ["orders.csv", "stray_1.csv"],
    }
    manifest_rows = [
        (run_id, name, str(tmp_path), "daily")
        for run_id, names in runs.items()
        for name in names
    ]
    return register_view(make_dataframe(spark, ingest.MANIFEST_SCHEMA, manifest_rows))


@pytest.fixture
def archive(spark, tmp_path):
    rows = [
        row
        for name, text in FILES.items()
        for row in make_file_rows(name, text.splitlines())
    ]
    pq.write_table(make_arrow_table(LINE_SCHEMA, rows), tmp_path / "lines.parquet")
    return str(tmp_path / "lines.parquet")


def test_ingest_appends_typed_rows_with_load_time_and_reports_bad_data(
    spark, tmp_path, registry, dataset
):
    write_files(tmp_path / "daily", FILES)
    files = ["orders_1.csv", "orders.csv", "a.b.csv", "orders_never.csv"]
    for _ in range(2):
        ingest.ingest_files(
            spark,
            str(tmp_path),
            files,
            registry,
            dataset,
            folder="daily",
            loaded_at=LOADED_AT,
        )
    expected_orders = [
        (1, datetime(2024, 3, 5, 6, 7, 8), LOADED_AT, None, "orders_1.csv", 2),
        (0, EPOCH, LOADED_AT, None, "orders_1.csv", 3),
        (4, EPOCH, LOADED_AT, None, "orders.csv", 2),
    ]
    assert_rows(
        spark.table(f"{dataset}.orders").drop("_source", BATCH_COLUMN),
        expected_orders * 2,
    )
    assert spark.table(f"{dataset}.{catalog_name('a.b')}").count() == 2
    descriptions = [
        column.description for column in spark.catalog.listColumns(f"{dataset}.orders")
    ]
    assert descriptions[:3] == ["Field id", "Field seen", "Injected timestamp"]
    rejects_df = spark.table(f"{dataset}.{batches.REJECTS_TABLE}")
    assert_rows(
        rejects_df.select("reason", "found_fields", "line"), [("malformed", 1, "3")] * 2
    )
    warnings_df = spark.table(f"{dataset}.{batches.WARNINGS_TABLE}").select(
        "column_name", "raw_value"
    )
    assert_rows(warnings_df, [("id", "x"), ("seen", "3/5/2024")] * 2)


def test_unregistered_table_aborts_run_before_any_write(
    spark, tmp_path, registry, dataset
):
    with pytest.raises(UnregisteredTableError, match="stray"):
        ingest.ingest_files(
            spark, write_files(tmp_path, FILES), list(FILES), registry, dataset
        )
    assert [
        table for table in spark.catalog.listTables(dataset) if not table.isTemporary
    ] == []


def test_manifest_runs_are_independent(spark, tmp_path, manifest, registry, dataset):
    write_files(tmp_path / "daily", FILES)
    ingest.ingest_runs(spark, manifest, registry, dataset)
    orders_df = spark.table(f"{dataset}.orders").select("_run_id", "id")
    assert_rows(orders_df, [(1, 1), (1, 0), (2, 1), (2, 0)])
    assert_rows(spark.table(f"{dataset}.{ingest.ABORTED_TABLE}"), [(3, "stray")])


def test_ingest_table_uses_explicit_schema_and_time_format(spark, archive, dataset):
    schema = "id:INTEGER,seen:DATETIME"
    ingest.ingest_table(
        spark, archive, "orders", schema, dataset, time_format="%m/%d/%Y"
    )
    orders_df = spark.table(f"{dataset}.orders").select("id", "seen")
    assert_rows(orders_df, [(1, EPOCH), (0, EPOCH), (4, datetime(2024, 3, 5))])


# Steps are patched by name, so "append_once" must match the name under which resume imports
# incremental.append_once.
@pytest.mark.parametrize(
    ("step", "calls"),
    [
        ("write_batch", 2),
        ("append_once", 0),
        ("publish_batch", 0),
        ("publish_batch", 4),
    ],
)
def test_ingest_resumes_after_interruption_at_any_step(
    spark, archive, manifest, registry, dataset, step, calls
):
    job_args = (spark, manifest, registry, dataset, archive)
    with stopped_at(resume if step == "append_once" else batches, step, calls):
        resume.ingest_pending(*job_args, tables_per_batch=1)
    if spark.catalog.tableExists(f"{dataset}.orders"):
        assert spark.table(f"{dataset}.orders").count() in (0, 4)

    assert resume.ingest_pending(*job_args)
    assert resume.ingest_pending(*job_args)
    assert_rows(
        resume.get_ledger_with_row_counts(spark, dataset),
        [
            (1, "a.b.csv", "a.b", 1, 1),
            (1, "orders_1.csv", "orders", 2, 4),
            (1, "orders_never.csv", "orders", 0, 4),
            (2, "orders_1.csv", "orders", 2, 4),
        ],
    )
    assert spark.table(f"{dataset}.{batches.REJECTS_TABLE}").count() == 2


def test_ingest_pending_returns_false_when_max_tables_leaves_work(
    spark, archive, manifest, registry, dataset
):
    assert not resume.ingest_pending(
        spark, manifest, registry, dataset, archive, max_tables=1
    )
    assert_rows(
        spark.table(f"{dataset}.{resume.LEDGER_TABLE}").select("table_name"), [("a.b",)]
    )


@pytest.mark.parametrize("job", [ingest.ingest_runs, resume.ingest_pending])
def test_each_file_is_read_from_its_own_bucket_and_folder(
    spark, tmp_path, registry, dataset, job
):
    # The gzip file is deliberately corrupt; opening it would fail the read.
    files = {
        "a/orders.csv": "h\n1,\n2,\n",
        "b/daily/orders.csv": "h\n3,\n",
        "a/orders.gz": "no",
    }
    root = write_files(tmp_path, files)
    locations = [
        (1, f"{root}/a", None),
        (1, f"{root}/b/", "daily"),
        (2, f"{root}/b", ""),
    ]
    manifest_rows = [
        (run_id, "orders.csv", bucket, folder) for run_id, bucket, folder in locations
    ]
    job(
        spark,
        register_view(make_dataframe(spark, ingest.MANIFEST_SCHEMA, manifest_rows)),
        registry,
        dataset,
    )
    assert_rows(spark.table(f"{dataset}.orders").select("id"), [(1,), (2,), (3,)])
    missing_df = spark.table(f"{dataset}.{ingest.MISSING_TABLE}").select(
        "run_id", "path"
    )
    assert_rows(missing_df, [(2, f"{root}/b/orders.csv")])


def test_late_file_stays_pending_and_ingested_files_are_not_reread(
    spark, tmp_path, registry, dataset
):
    manifest_rows = [
        (1, name, str(tmp_path), None) for name in ("orders_1.csv.gz", "orders_2.csv")
    ]
    manifest = register_view(
        make_dataframe(spark, ingest.MANIFEST_SCHEMA, manifest_rows)
    )
    write_files(tmp_path, {"orders_1.csv.gz": gzip.compress(b"h\n1,\n")})
    resume.ingest_pending(spark, manifest, registry, dataset)
    write_files(
        tmp_path,
        {"orders_1.csv.gz": "no longer readable", "orders_2.csv": "h\n2,\n3,\n"},
    )
    resume.ingest_pending(spark, manifest, registry, dataset)
    assert_rows(
        resume.get_ledger_with_row_counts(spark, dataset),
        [(1, "orders_1.csv.gz", "orders", 1, 3), (1, "orders_2.csv", "orders", 2, 3)],
    )


def test_line_numbers_are_preserved_across_input_splits(
    spark, tmp_path, registry, dataset
):
    text = "".join(f"{line_no}{',' * (line_no % 9 > 0)}\n" for line_no in range(1, 400))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        ingest.ingest_folder(
            spark, write_files(tmp_path, {"orders.csv": text}), registry, dataset
        )
    orders_df = spark.table(f"{dataset}.orders").select("id", "_line_no")
    rejects_df = spark.table(f"{dataset}.{batches.REJECTS_TABLE}").selectExpr(
        "int(line)", "line_no"
    )
    assert_rows(
        orders_df.union(rejects_df), [(line_no, line_no) for line_no in range(2, 400)]
    )


def test_lines_are_staged_by_table_without_a_sort(spark, tmp_path, registry, dataset):
    ingest.ingest_folder(spark, write_files(tmp_path, FILES), registry, dataset)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    staging_plan = next(plan for plan in plans if ") Scan text" in plan)
    assert ") WriteFiles" in staging_plan and ") Sort" not in staging_plan


def test_schemas_evolve_with_registry_and_conflict_leaves_tables_unchanged(
    spark, tmp_path, dataset
):
    folder = write_files(tmp_path, {"orders.csv": "h\n1,2\n", "items.csv": "h\n3\n"})
    old_registry = make_registry_view(
        spark, orders={"id": "INTEGER", "token": "STRING"}, items={"n": "FLOAT"}
    )
    new_registry = make_registry_view(
        spark, orders={"ID": "STRING", "id": "FLOAT"}, items={"n": "INTEGER"}
    )
    ingest.ingest_folder(spark, folder, old_registry, dataset)
    with pytest.raises(SchemaMismatchError, match="items"):
        ingest.ingest_folder(spark, folder, new_registry, dataset)
    with stopped_at(batches, "write_batch", 1):
        ingest.ingest_folder(spark, folder, new_registry, dataset, skip_conflicts=True)
    assert_rows(
        spark.table(f"{dataset}.orders").selectExpr("typeof(id)"), [("bigint",)]
    )

    ingest.ingest_folder(spark, folder, new_registry, dataset, skip_conflicts=True)
    orders_df = spark.table(f"{dataset}.orders").selectExpr(
        "string(id)", "token", "ID_1"
    )
    assert_rows(orders_df, [("1.0", "2", None), ("2.0", None, "1")])
    assert_rows(spark.table(f"{dataset}.items").select("n"), [(3.0,)])
    assert_rows(
        spark.table(f"{dataset}.{batches.CHANGES_TABLE}").drop("_RAWTIMESTAMP"),
        [
            ("orders", "id", "widened", "INTEGER", "FLOAT", False),
            ("orders", "token", "lost", "STRING", None, False),
            ("orders", "ID", "gained", None, "STRING", False),
            ("items", "n", "conflict", "FLOAT", "INTEGER", True),
        ],
    )


def test_failure_during_publish_leaves_no_rows(spark, archive, registry, dataset):
    with stopped_at(batches, "publish_batch", 3):
        ingest.ingest_folder(spark, archive, registry, dataset)
    assert all(
        spark.table(t).isEmpty()
        for t in batches.get_batch_tables(dataset, ["orders", "a.b"])
    )


def test_batch_resumable_and_streaming_ingest_share_a_dataset(
    spark, tmp_path, archive, manifest, registry, dataset
):
    bucket = write_files(tmp_path / "in", FILES)
    ingest.ingest_files(spark, bucket, ["orders.csv"], registry, dataset)
    resume.ingest_pending(spark, manifest, registry, dataset, archive)
    options = StreamOptions(checkpoint=str(tmp_path / "state"))
    stream_ingest(spark, archive, registry, dataset, options).awaitTermination()
    spark.catalog.refreshTable(f"{dataset}.orders")
    assert spark.table(f"{dataset}.orders").count() == 1 + 4 + 3


def test_replay_is_idempotent_and_recovers_from_interruption(
    spark, archive, registry, dataset
):
    ingest.ingest_folder(spark, archive, registry, dataset)
    updated_registry = make_registry_view(spark, stray={"n": "INTEGER"})
    with stopped_at(replay, "replace_batch", 0):
        replay.replay_rejects(spark, updated_registry, dataset)
    for _ in range(2):
        replay.replay_rejects(spark, updated_registry, dataset)
    assert_rows(
        spark.table(f"{dataset}.stray").select("n", "_file_name"), [(0, "stray_1.csv")]
    )
    assert_rows(
        spark.table(f"{dataset}.{batches.REJECTS_TABLE}").select("line"), [("3",)]
    )
    warnings_df = spark.table(f"{dataset}.{batches.WARNINGS_TABLE}")
    assert warnings_df.filter("table_name = 'stray'").count() == 1


def test_distinct_names_get_distinct_tables_and_columns():
    names = ["contacts", "Contacts", "a.b", "a-b", "", "1"]
    assert len(set(map(catalog_name, names))) == len(names)
    assert catalog_name("contacts") == "contacts"
    target = TargetTable("t", parse_schema("id,ID,_line_no,id_2"))
    assert [c.stored_name for c in target.columns()] == [
        "id",
        "ID_2",
        "_line_no_3",
        "id_2_4",
    ]
