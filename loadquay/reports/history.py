"""Reports on an append-only warehouse table's history and the changes a reload would make."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loadquay.feeds import parse_feed_records
from loadquay.operators.ordered import compute_value_periods
from loadquay.reports.join_keys import count_rows_per_side
from loadquay.sources.tables import ENTRY_ORDER


def build_job_history(people: DataFrame) -> DataFrame:
    """Return each name's jobs in order, with the validity interval of each."""
    records = (
        people.filter("name IS NOT NULL").select("name", "job", *ENTRY_ORDER).distinct()
    )
    return compute_value_periods(records, "name", "job", ENTRY_ORDER)


def compute_replacement_diff(people: DataFrame, job_lines: DataFrame) -> DataFrame:
    """List the ``(name, job)`` pairs whose row count a reload from the job files would change."""
    incoming = parse_feed_records(job_lines, "job").select("name", "job")
    return (
        count_rows_per_side(people.select("name", "job"), incoming)
        .toDF("name", "job", "old_rows", "new_rows")
        .filter("old_rows != new_rows")
        .selectExpr(
            "*",
            """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                    ELSE 'recounted' END AS change_kind""",
        )
    )
