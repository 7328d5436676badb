"""Plans that maintain warehouse tables or report on their history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.functions.times import is_late
from loadquay.jobs import maintain
from loadquay.operators.routing import filter_lines_by_table
from loadquay.reports.history import build_job_history, compute_replacement_diff
from loadquay.reports.payments import aggregate_by_job_month
from loadquay.schema import field_names
from loadquay.scratch import create_scratch_dataset
from loadquay.sinks.tables import replace_table
from loadquay.sources.tables import (
    PAYMENT_SCHEMA,
    READING_SCHEMA,
    read_table,
    read_tables,
    table_path,
    register_table_view,
)


def upsert_people_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the latest record per name, upsert the job files, and return the result."""
    table = f"{create_scratch_dataset(spark, 'people')}.current_people"
    maintain.snapshot_people(
        spark, register_table_view(spark, data_dir, "people"), table
    )
    maintain.merge_job_files(spark, table_path(data_dir, "job_lines"), table)
    return spark.table(table)


def upsert_payments_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert payments by ID so that corrections replace earlier rows, and return the result.

    Rows from the first half of the arrival time range are loaded first, then the rest are merged.
    """
    table = f"{create_scratch_dataset(spark, 'payments')}.payments"
    lines = filter_lines_by_table(
        read_table(spark, data_dir, "landing_lines"), "payments"
    )
    arrival_seconds = F.unix_seconds("arrived_at")
    min_arrival, max_arrival = (
        lines.agg(F.min(arrival_seconds), F.max(arrival_seconds)).fillna(0).first()
    )
    in_first_half = arrival_seconds <= (min_arrival + max_arrival) // 2
    for batch in (lines.filter(in_first_half), lines.filter(~in_first_half)):
        maintain.upsert_lines(batch, table, PAYMENT_SCHEMA, "payment_id")
    return spark.table(table).select(*field_names(PAYMENT_SCHEMA))


def backfill_late_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition on-time readings by day, backfill late ones, and count daily total and late rows."""
    table = f"{create_scratch_dataset(spark, 'readings')}.readings"
    lines = filter_lines_by_table(
        read_table(spark, data_dir, "landing_lines"), "readings"
    )
    arrived_late = is_late("exported_at", "arrived_at")
    for batch in (lines.filter(~arrived_late), lines.filter(arrived_late)):
        maintain.backfill_lines(batch, table, READING_SCHEMA, "seen")
    by_day = spark.table(table).groupBy("seen_day")
    return by_day.agg(
        F.expr("count(*) AS row_count"), F.expr("count_if(late) AS late_rows")
    )


def compact_appended_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a copy of the warehouse table in place, removing duplicates from repeated appends."""
    table = f"{create_scratch_dataset(spark, 'people')}.people"
    replace_table(read_table(spark, data_dir, "people"), table)
    maintain.compact_table(spark, table)
    return spark.table(table)


def preview_replace_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the rows added and removed by overwriting the warehouse table with the job files."""
    return compute_replacement_diff(
        *read_tables(spark, data_dir, "people", "job_lines")
    )


def job_history_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each name's job history as validity intervals."""
    return build_job_history(read_table(spark, data_dir, "people"))


def payments_by_job_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the landed payments by the payer's job and the payment month."""
    return aggregate_by_job_month(
        *read_tables(spark, data_dir, "landing_lines", "people")
    )
