"""Table maintenance without full reloads: merges, backfills and compaction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay import storage
from loadquay.feeds import parse_feed_records
from loadquay.functions.text import DEFAULT_ENCODING
from loadquay.functions.times import is_late, to_utc_date
from loadquay.names import quoted
from loadquay.operators.coercion import coerce_columns
from loadquay.operators.conform import bind_by_position, read_value
from loadquay.operators.joins import apply_changes, deduplicate_by_key
from loadquay.operators.parsing import split_lines, split_rejects, field_count_error
from loadquay.operators.skew import balanced_join
from loadquay.schema import Schema, parse_schema
from loadquay.scratch import materialize
from loadquay.sinks.incremental import append_missing, filter_new_rows, upsert
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import (
    LINE_IDENTITY,
    LINE_ORDER,
    numbered_lines,
    scan_lines,
    with_scan_columns,
)
from loadquay.sources.tables import ENTRY_ORDER


def archive_files(
    spark: SparkSession,
    input_path: str,
    lines_path: str,
    encoding: str = DEFAULT_ENCODING,
) -> None:
    """Append new lines from text files to a stored line table for streams and reports to read.

    Lines are keyed by full file path and line number, so a rerun appends only new lines. If an
    existing key arrives with different text, the job fails and nothing is appended.
    """
    with numbered_lines(
        spark, input_path, encoding=encoding, allow_empty=True
    ) as lines:
        if storage.is_folder(spark, lines_path):
            archived_lines = spark.read.schema(lines.schema).parquet(lines_path)
            incoming_files = materialize(lines.select("source").distinct())
            existing_lines = balanced_join(
                archived_lines, incoming_files, ["source"], "semi"
            )
            lines = filter_new_rows(
                lines, existing_lines, LINE_IDENTITY, content="line"
            )
        lines.write.mode("append").parquet(lines_path)


def snapshot_people(spark: SparkSession, people_table: str, output_table: str) -> None:
    """Initialize a snapshot table with the latest warehouse record for each name."""
    people_df = spark.table(people_table).filter("name IS NOT NULL")
    latest_df = deduplicate_by_key(people_df, ["name"], ENTRY_ORDER, last=True)
    replace_table(
        latest_df.selectExpr("name", "job", "email", "'kept' AS outcome"), output_table
    )


def merge_job_files(spark: SparkSession, input_path: str, table: str) -> None:
    """Upsert the latest job for each name from the job files into a table keyed by name.

    New names are inserted and other columns are preserved. ``outcome`` records the merge action.
    """
    records = parse_feed_records(scan_lines(spark, input_path), "job")
    changes = deduplicate_by_key(records, ["name"], LINE_ORDER, last=True).select(
        "name", "job"
    )
    replace_table(apply_changes(spark.table(table), changes, "name"), table)


def upsert_files(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: str | Schema,
    key: str,
    buckets: int | None = None,
) -> None:
    """Upsert CSV files into a current-state table. See :func:`upsert_lines`."""
    with numbered_lines(spark, input_path, allow_empty=True) as lines:
        upsert_lines(lines, table, schema, key, buckets)


def backfill_files(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: str | Schema,
    time_column: str,
) -> None:
    """Append CSV files to a table partitioned by day. See :func:`backfill_lines`."""
    with numbered_lines(spark, input_path, allow_empty=True) as lines:
        backfill_lines(lines, table, schema, time_column)


def upsert_lines(
    lines: DataFrame,
    table: str,
    schema: str | Schema,
    key: str,
    buckets: int | None = None,
) -> None:
    """Upsert CSV lines into a current-state table that holds the latest record for each key.

    Each row tracks its source line, so batches can be replayed or arrive out of order. Malformed
    lines and lines without a valid key go to ``<table>_quarantine``.
    """
    binding = bind_by_position(parse_schema(schema))
    key_field, raw_key = next(pair for pair in binding if pair[0].name == key)
    key_error = F.when(F.isnull(read_value(raw_key, key_field.type)), f"no valid {key}")
    valid_df = _quarantine_invalid_lines(
        lines, F.coalesce(field_count_error(len(binding)), key_error), table
    )
    typed_df = valid_df.select(*coerce_columns(binding), *LINE_ORDER)
    upsert(
        deduplicate_by_key(typed_df, [key], LINE_ORDER, last=True),
        table,
        [key],
        LINE_ORDER,
        buckets,
    )


def backfill_lines(
    lines: DataFrame, table: str, schema: str | Schema, time_column: str
) -> None:
    """Append CSV lines to a table partitioned by ``<time_column>_day``.

    Lines are keyed by full file path and line number. Existing lines are skipped, but one redelivered
    for the same day with different text fails the job. Partitions without new lines are untouched.
    ``late`` flags late-arriving rows. Malformed lines go to ``<table>_quarantine``.
    """
    binding = bind_by_position(parse_schema(schema))
    partition_column = f"{time_column}_day"
    typed_df = _quarantine_invalid_lines(
        lines, field_count_error(len(binding)), table
    ).select(
        *coerce_columns(binding),
        "file_name",
        *LINE_IDENTITY,
        F.xxhash64("line").alias("line_hash"),
        is_late("exported_at", "arrived_at").alias("late"),
    )
    typed_df = typed_df.withColumn(partition_column, to_utc_date(time_column))
    append_missing(
        typed_df, table, LINE_IDENTITY, partition_column, content="line_hash"
    )


def compact_table(
    spark: SparkSession, table: str, order_by: Sequence[str] = ENTRY_ORDER
) -> None:
    """Deduplicate a table in place, keeping the first of any rows that differ only in ``order_by``.

    ``copies`` counts the original rows in each group and accumulates across compactions.
    """
    df = spark.table(table)
    columns = [name for name in df.columns if name != "copies"]
    dedup_keys = [quoted(name) for name in columns if name not in order_by]
    copies_expr = "coalesce(copies, 1)" if "copies" in df.columns else "1"
    compacted_df = df.groupBy(*dedup_keys).agg(
        F.min(F.struct(*order_by)).alias("_first"),
        F.expr(f"sum({copies_expr}) AS copies"),
    )
    replace_table(
        compacted_df.select("*", "_first.*").select(*map(quoted, columns), "copies"),
        table,
    )


def _quarantine_invalid_lines(lines: DataFrame, error: Column, table: str) -> DataFrame:
    """Idempotently quarantine CSV lines where ``error`` is not null and return the valid lines."""
    parsed_df = split_lines(with_scan_columns(lines))
    valid_df, rejected_df = split_rejects(
        parsed_df, error, ["file_name", *LINE_IDENTITY]
    )
    append_missing(rejected_df, f"{table}_quarantine", LINE_IDENTITY, content="line")
    return valid_df
