"""Tests for table and file sinks: data preservation, atomicity and idempotency."""

import csv
from datetime import date
from pathlib import Path
from urllib.parse import urlsplit

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from loadquay.errors import SchemaMismatchError
from loadquay.names import to_sql_literal
from loadquay.scratch import scratch_root, staged
from loadquay.sinks import files, incremental, tables
from tests.support import START, assert_rows, make_dataframe, collect_rows


def with_failing_assertion(df):
    return df.filter("assert_true(id < 5, 'planned failure') IS NULL")


def ids(*values):
    return [(value,) for value in values]


def test_replace_table_supports_reading_from_target(spark, dataset):
    table = f"{dataset}.t"
    tables.replace_table(spark.range(3), table)
    tables.replace_table(spark.table(table).selectExpr("id + 10 AS id"), table)
    assert_rows(spark.table(table), ids(10, 11, 12))
    (superseded_dir,) = tables.list_superseded_folders(spark, table)
    assert_rows(spark.read.parquet(superseded_dir), ids(0, 1, 2))


def test_failed_write_leaves_table_unchanged(spark, dataset):
    table = f"{dataset}.t"
    tables.replace_table(spark.range(2), table)
    for write in (tables.replace_table, tables.append_table):
        with pytest.raises(Exception, match="planned failure"):
            write(with_failing_assertion(spark.range(10)), table)
        assert_rows(spark.table(table), ids(0, 1))


def test_replace_with_different_schema_keeps_old_table_as_backup(spark, dataset):
    spark.range(2).write.saveAsTable(f"{dataset}.t")
    tables.replace_table(
        spark.table(f"{dataset}.t").selectExpr("string(id) AS s"), f"{dataset}.t"
    )
    assert_rows(spark.table(f"{dataset}.t"), ids("0", "1"))
    (backup_table,) = spark.catalog.listTables(dataset, "t_replaced_*")
    assert_rows(spark.table(f"{dataset}.{backup_table.name}"), ids(0, 1))


def test_writes_stay_under_database_location_with_special_characters(spark, tmp_path):
    table = "odd_place.t"
    database_dir = str(tmp_path / "it's 100% odd")
    spark.sql(f"CREATE DATABASE odd_place LOCATION {to_sql_literal(database_dir)}")
    for _ in range(2):
        tables.replace_table(spark.range(1), table)
    tables.append_table(spark.range(1), table)
    assert_rows(spark.table(table), ids(0, 0))
    assert [entry.name for entry in tmp_path.iterdir()] == ["it's 100% odd"]


def test_append_resolves_columns_by_name_and_preserves_comments(spark, dataset):
    table, description = f"{dataset}.t", "it's \\ odd"
    df = make_dataframe(spark, "a int, `b (kg)` string", [(1, "x")])
    tables.append_table(df.withMetadata("a", {"comment": description}), table)
    tables.append_table(df.select("b (kg)", "a"), table)
    tables.append_table(df.select("a"), table)
    assert_rows(spark.table(table), [(1, "x"), (1, "x"), (1, None)])
    assert spark.catalog.listColumns(table)[0].description == description
    for incompatible_df in (
        df.withColumn("extra", F.lit(1)),
        df.withColumn("a", F.lit("1")),
    ):
        with pytest.raises(SchemaMismatchError):
            tables.append_table(incompatible_df, table)


def test_batch_append_is_atomic_and_idempotent(spark, dataset):
    table = f"{dataset}.t"
    with pytest.raises(Exception, match="planned failure"):
        incremental.append_once(with_failing_assertion(spark.range(10)), table, "first")
    assert spark.table(table).isEmpty()
    for batch_name in ("first", "first", "second"):
        incremental.append_once(spark.range(2), table, batch_name)
    assert_rows(spark.table(table).select("id"), ids(0, 1, 0, 1))


def test_compaction_merges_earlier_stream_batches_but_not_latest(spark, dataset):
    table = f"{dataset}.t"
    incremental.append_once(spark.range(-1, 0), table, "other_0")
    for batch_id in [*range(8), 7]:
        incremental.append_once(
            spark.range(batch_id, batch_id + 1), table, f"stream_{batch_id}"
        )
        incremental.compact_earlier_batches(
            spark, table, f"stream_{batch_id}", merge_after=2
        )
    assert_rows(spark.table(table).select("id"), ids(*range(-1, 8)))
    partitions = incremental.list_partition_values(spark, table)
    assert partitions == [
        "merged-merged-stream_3",
        "merged-stream_5",
        "other_0",
        "stream_6",
        "stream_7",
    ]


def test_next_write_completes_interrupted_table_redefinition(spark, dataset):
    table = f"{dataset}.t"
    incremental.append_once(spark.range(2), table, "first")
    spark.sql(f"ALTER TABLE {table} RENAME TO {table}__successor")
    assert not incremental.append_once(spark.range(2), table, "first")
    assert spark.table(table).count() == 2


def test_incremental_writes_reject_non_incremental_table(spark, dataset):
    tables.append_table(spark.range(1), f"{dataset}.t")
    with pytest.raises(SchemaMismatchError, match="batches"):
        incremental.write_batch(spark.range(1), f"{dataset}.t", tables.new_version_id())
    with pytest.raises(SchemaMismatchError, match="upserts"):
        incremental.upsert(spark.range(1), f"{dataset}.t", ["id"])


def test_append_missing_writes_only_to_partitions_with_new_rows(spark, dataset):
    table, schema = f"{dataset}.t", "id int, day date"
    existing_rows = [(1, date(1, 1, 1)), (2, date(2024, 1, 2)), (3, date(2024, 1, 3))]
    incremental.append_missing(
        make_dataframe(spark, schema, existing_rows), table, ["id"], "day"
    )
    files_before = set(spark.table(table).inputFiles())
    incoming_df = make_dataframe(
        spark, schema, [existing_rows[0], (4, date(2024, 1, 3))]
    )
    # Corrupt the middle date partition to verify pruning: reading it would fail the job.
    (pruned_file,) = (
        Path(urlsplit(uri).path) for uri in files_before if "day=2024-01-02" in uri
    )
    original_bytes = pruned_file.read_bytes()
    pruned_file.write_bytes(bytes(len(original_bytes)))
    for _ in range(2):
        incremental.append_missing(incoming_df, table, ["id"], "day")
    pruned_file.write_bytes(original_bytes)
    assert_rows(spark.table(table), [*existing_rows, (4, date(2024, 1, 3))])
    (added_file,) = files_before ^ set(spark.table(table).inputFiles())
    assert "day=2024-01-03" in added_file


def test_upsert_rewrites_only_affected_buckets_and_keeps_newer_rows(spark, dataset):
    table = f"{dataset}.t"
    schema = "k int, version int, v string"
    existing_rows = [(k, 5, "old") for k in [None, *range(40)]]
    incremental.upsert(
        make_dataframe(spark, schema, existing_rows),
        table,
        ["k"],
        ["version"],
        buckets=3,
    )
    dirs_before = {Path(f).parent for f in spark.table(table).inputFiles()}
    incremental.upsert(
        make_dataframe(spark, schema, [(None, 6, "new")]), table, ["k"], ["version"]
    )
    assert (
        len(dirs_before & {Path(f).parent for f in spark.table(table).inputFiles()})
        == 2
    )

    changes_df = make_dataframe(spark, schema, [(0, 4, "stale"), (99, 1, "added")])
    for _ in range(2):
        incremental.upsert(changes_df, table, ["k"], ["version"])
    expected = [(None, 6, "new"), *existing_rows[1:], (99, 1, "added")]
    assert_rows(spark.table(table).drop(incremental.BUCKET_COLUMN), expected)


def test_merge_on_read_upsert_writes_only_deltas_until_compaction(spark, dataset):
    table = f"{dataset}.t"
    expected = {}
    stored_row_counts = []
    for batch_id, keys in enumerate([[None, *range(9)], [None], [1, 99], [], [1]]):
        expected.update(dict.fromkeys(keys, batch_id))
        changes_df = make_dataframe(
            spark, "k int, v int", [(key, batch_id) for key in keys]
        )
        incremental.upsert_merge_on_read(changes_df, table, ["k"], merge_after=3)
        assert_rows(spark.table(table), expected.items())
        stored_row_counts.append(spark.table(f"{table}_rows").count())
    assert stored_row_counts == [10, 11, 13, 11, 12]
    assert len(tables.list_superseded_folders(spark, f"{table}_rows")) == 4


def test_json_lines_write_is_lossless_and_does_not_overwrite(spark, tmp_path):
    texts = [None, "", " a\r\nb ", '"\\', "\N{GRINNING FACE}\x00"]
    df = make_dataframe(
        spark, "s string, at timestamp", [(None, None), *((s, START) for s in texts)]
    )
    output_dir = str(tmp_path / "dump")
    files.write_json_lines(df, output_dir)
    assert spark.read.text(output_dir).count() == df.count()
    assert_rows(files.read_json_lines(spark, output_dir, df.schema), collect_rows(df))
    with pytest.raises(AnalysisException, match="already exists"):
        files.write_json_lines(df, output_dir)


def test_exported_csv_round_trips_through_python_csv_reader(spark, tmp_path):
    rows = [(" a ", "b,c"), ('say "hi"', "two\r\nlines"), ("", "\N{GRINNING FACE}\\")]
    files.write_csv(
        make_dataframe(spark, "a string, b string", rows), str(tmp_path / "out")
    )
    actual_rows = []
    for part_file in (tmp_path / "out").glob("part-*"):
        with part_file.open(encoding="utf-8", newline="") as csv_file:
            actual_rows += map(tuple, csv.reader(csv_file))
    assert sorted(actual_rows) == sorted(rows)


def test_staged_data_is_cleaned_up_on_exit(spark):
    root = Path(scratch_root(spark))
    entries_before = set(root.iterdir())
    with staged(spark.range(3)) as staged_df:
        assert staged_df.count() == 3
    assert set(root.iterdir()) == entries_before
