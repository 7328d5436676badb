"""Aggregations over the landed payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.notation import finite_or_null
from loadquay.functions.times import to_utc_date
from loadquay.operators.coercion import coerce_columns
from loadquay.operators.conform import bind_by_position
from loadquay.operators.joins import left_join_first
from loadquay.operators.parsing import has_field_count, split_lines
from loadquay.operators.routing import filter_lines_by_table
from loadquay.sources.tables import ENTRY_ORDER, PAYMENT_SCHEMA


def aggregate_by_job_month(lines: DataFrame, people: DataFrame) -> DataFrame:
    """Count payments and sum their finite amounts by month and the payer's first job.

    Payments are pre-aggregated, so the join processes one row per payer and month.
    """
    payments_df = (
        split_lines(filter_lines_by_table(lines, "payments"))
        .filter(has_field_count(len(PAYMENT_SCHEMA)))
        .select(*coerce_columns(bind_by_position(PAYMENT_SCHEMA)))
    )
    payer_totals_df = payments_df.groupBy(
        "name", F.trunc(to_utc_date("paid"), "month").alias("paid_month")
    ).agg(
        F.expr("count(*) AS payments"),
        F.sum(finite_or_null(F.col("amount"))).alias("amount"),
    )
    return (
        left_join_first(payer_totals_df, people, "name", ENTRY_ORDER, values=["job"])
        .groupBy("job", "paid_month")
        .agg(
            F.expr("sum(payments) AS payment_count"),
            F.expr("coalesce(sum(amount), 0D) AS total_amount"),
        )
    )
