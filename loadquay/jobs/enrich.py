"""Enrich ``name,email`` files with job values from a warehouse table."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.feeds import parse_email_lines
from loadquay.jobs.load import load_plain
from loadquay.jobs.refusal import reject_invalid_files
from loadquay.operators.cogroup import (
    CogroupInput,
    cogroup,
    cogroup_pages,
    cogroup_unordered,
)
from loadquay.operators.conform import bind_by_name, cast_or_fail
from loadquay.operators.joins import left_join_first
from loadquay.operators.parsing import (
    Dialect,
    bind_by_position,
    split_lines,
    field_count_error,
)
from loadquay.operators.skew import fits_broadcast
from loadquay.schema import Schema, parse_schema
from loadquay.scratch import cached, staged
from loadquay.sinks.tables import append_table, replace_table
from loadquay.sources.lines import SCAN_POSITION, scan_lines, staged_scan
from loadquay.sources.tables import ENTRY_ORDER

ENRICHED_SCHEMA = """[
  {"name": "name", "type": "STRING", "mode": "NULLABLE"},
  {"name": "job", "type": "STRING", "mode": "NULLABLE"},
  {"name": "email", "type": "STRING", "mode": "NULLABLE"}
]"""


def query_jobs(spark: SparkSession, table: str) -> tuple[DataFrame, Sequence[str]]:
    """Return the names and jobs in a warehouse table, along with its ordering columns.

    A table without load-time metadata has no ordering columns, in which case its rows are ordered
    by job alone.
    """
    order_by = [name for name in ENTRY_ORDER if name in spark.table(table).columns]
    return (
        spark.sql(f"SELECT {', '.join(['name', 'job', *order_by])} FROM {table}"),
        order_by,
    )


def enrich_first_match(
    spark: SparkSession, input_path: str, jobs_table: str, output_table: str
) -> None:
    """Enrich each email record with the job from the first warehouse match on name, if any."""
    jobs_df, order_by = query_jobs(spark, jobs_table)
    parsed_df = parse_email_lines(scan_lines(spark, input_path)).select("name", "email")
    # A shuffle join checks for skewed keys first, so stage the input to avoid a second text scan.
    with (
        nullcontext(parsed_df) if fits_broadcast(jobs_df) else staged(parsed_df)
    ) as emails_df:
        enriched_df = left_join_first(
            emails_df, jobs_df, "name", order_by, values=["job"]
        )
        replace_table(
            _apply_declared_schema(enriched_df, ENRICHED_SCHEMA), output_table
        )


def enrich_in_place(
    spark: SparkSession,
    input_path: str,
    table: str,
    schema: str | Schema = ENRICHED_SCHEMA,
    strict: bool = False,
) -> None:
    """Look up each record's latest job in a table, then overwrite that table with the result.

    A file containing an unmatched name is rejected entirely and recorded in ``<table>_refused``.
    With ``strict``, the job fails instead and the table is left unchanged.
    """
    jobs_df, order_by = query_jobs(spark, table)
    lookup_error = F.expr(
        "IF(found, NULL, format_string('no entry for the name \"%s\"', name))"
    )
    with staged_scan(spark, input_path) as (lines_df, renumber):
        emails_df = parse_email_lines(lines_df, place=SCAN_POSITION)
        joined_df = left_join_first(
            emails_df,
            jobs_df,
            "name",
            order_by,
            last=True,
            matched="found",
            values=["job"],
        )
        with cached(joined_df):
            valid_df = reject_invalid_files(
                joined_df, lookup_error, renumber, table, strict
            )
            replace_table(_apply_declared_schema(valid_df, schema), table)


def load_and_enrich(
    spark: SparkSession,
    jobs_path: str,
    emails_path: str,
    jobs_table: str,
    output_table: str,
) -> None:
    """Load job files into a table and, on success, use it to enrich the email files."""
    load_plain(spark, jobs_path, jobs_table)
    enrich_first_match(spark, emails_path, jobs_table, output_table)


def append_email_job_groups(
    spark: SparkSession,
    input_path: str,
    jobs_table: str,
    output_table: str,
    strict: bool = False,
    headerless: bool = False,
    page_size: int | None = None,
) -> None:
    """Append one row per name with all its emails from the files and jobs from the warehouse.

    If any line does not contain exactly one comma, the entire file is rejected and recorded in
    ``<output_table>_refused``; with ``strict``, the job fails instead. If ``page_size`` is set,
    groups with more elements than that are paginated across rows.
    """
    jobs_df, _ = query_jobs(spark, jobs_table)
    with staged_scan(spark, input_path, headerless=headerless) as (lines_df, renumber):
        parsed_df = split_lines(lines_df, Dialect.VERBATIM)
        valid_df = reject_invalid_files(
            parsed_df, field_count_error(2), renumber, output_table, strict
        )
        emails_df = bind_by_position(valid_df, ["name", "email"])
        append_table(
            cogroup_emails_and_jobs(emails_df, jobs_df, page_size), output_table
        )


def cogroup_emails_and_jobs(
    emails_df: DataFrame,
    jobs_df: DataFrame,
    page_size: int | None = None,
    in_order: bool = True,
) -> DataFrame:
    """Cogroup all values into ``(name, emails, jobs)``, sorting both arrays if ``in_order``.

    Set ``page_size`` to paginate groups across numbered rows if they may be too large for one task.
    """
    inputs = {
        "emails": CogroupInput(emails_df, "email"),
        "jobs": CogroupInput(jobs_df, "job"),
    }
    if page_size:
        return cogroup_pages(inputs, "name", page_size=page_size)
    return cogroup(inputs, "name") if in_order else cogroup_unordered(inputs, "name")


def _apply_declared_schema(enriched_df: DataFrame, schema: str | Schema) -> DataFrame:
    records_df = enriched_df.select("name", "job", "email")
    return cast_or_fail(records_df, bind_by_name(records_df, parse_schema(schema)))
