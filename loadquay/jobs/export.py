"""Dump and export jobs for downstream consumers and debugging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import SparkSession

from loadquay.feeds import parse_email_lines
from loadquay.jobs.enrich import cogroup_emails_and_jobs, query_jobs
from loadquay.names import quoted
from loadquay.operators.parsing import Dialect, split_records
from loadquay.operators.projection import audit_rows
from loadquay.sinks.files import write_csv, write_json_lines
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import scan_lines


def dump_records(
    spark: SparkSession,
    input_path: str,
    output_folder: str,
    columns: Sequence[str] = ("name", "email"),
) -> None:
    """Split each data line on commas, preserving quotes, and write the records as JSON Lines."""
    records = split_records(scan_lines(spark, input_path), columns, Dialect.VERBATIM)
    write_json_lines(records.select(*map(quoted, columns)), output_folder)


def dump_query(spark: SparkSession, query: str, output_folder: str) -> None:
    """Run a SQL query and write the result as JSON Lines."""
    write_json_lines(spark.sql(query), output_folder)


def dump_groups(
    spark: SparkSession,
    input_path: str,
    jobs_table: str,
    output_folder: str,
    page_size: int | None = None,
) -> None:
    """Cogroup the input files' emails with jobs by name and write one JSON line per name.

    With ``page_size``, groups with more elements than that are paginated across multiple lines.
    """
    emails = parse_email_lines(scan_lines(spark, input_path), Dialect.VERBATIM)
    jobs, _ = query_jobs(spark, jobs_table)
    write_json_lines(
        cogroup_emails_and_jobs(emails, jobs, page_size, in_order=False), output_folder
    )


def export_csv(
    spark: SparkSession, table: str, output_folder: str, columns: Sequence[str] = ()
) -> None:
    """Export a table, or a subset of its columns, as CSV files with minimal quoting."""
    df = spark.table(table)
    write_csv(df.select(*map(quoted, columns or df.columns)), output_folder)


def audit_table(
    spark: SparkSession,
    table: str,
    column: str,
    output_table: str,
    keep: Sequence[str] = (),
) -> None:
    """Record every row's contents, its type and one inspected column in an audit table."""
    replace_table(audit_rows(spark.table(table), column, keep), output_table)
