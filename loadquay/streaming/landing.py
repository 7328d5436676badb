"""Streaming ingestion and data quality monitoring for landed lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadquay.functions.times import to_utc_date
from loadquay.jobs.batches import get_batch_tables, ingest_lines
from loadquay.operators.routing import WELL_FORMED_CONDITION, parse_registered_lines
from loadquay.sinks.incremental import compact_earlier_batches
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import LINE_SCHEMA
from loadquay.streaming.runner import StreamOptions, read_stream, start_stream


def stream_ingest(
    spark: SparkSession,
    lines_path: str,
    registry_table: str,
    dataset: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Route, validate, cast and append incoming lines exactly once, with ingestion metadata.

    Malformed lines and lines for unregistered tables go to ``<dataset>.ingest_rejects``.
    """
    registry = spark.table(registry_table)

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        targets = ingest_lines(batch_df, registry, dataset, batch=batch_name)
        for table in get_batch_tables(
            dataset, [target.table_name for target in targets]
        ):
            compact_earlier_batches(spark, table, batch_name)

    lines = read_stream(spark, lines_path, LINE_SCHEMA, options)
    return start_stream(lines, "append", write_batch, options)


def stream_reject_rates(
    spark: SparkSession,
    lines_path: str,
    registry_table: str,
    output_table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a table of malformed line rates per registered table and export day.

    No watermark is set because late data must always be counted. The state and output have only
    one row per table and day, so each micro-batch replaces the whole output table.
    """
    lines = read_stream(spark, lines_path, LINE_SCHEMA, options)
    rates = (
        parse_registered_lines(lines, spark.table(registry_table))
        .groupBy("table_name", to_utc_date("exported_at").alias("export_day"))
        .agg(
            F.expr("count(*) AS data_lines"),
            F.expr(f"count_if(NOT {WELL_FORMED_CONDITION}) AS malformed_lines"),
        )
        .selectExpr("*", "malformed_lines / data_lines AS reject_rate")
    )

    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        replace_table(batch_df, output_table)
        spark.catalog.refreshTable(output_table)

    return start_stream(rates, "complete", write_batch, options)
