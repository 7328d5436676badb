"""Plans that run a streaming job over all available data and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadquay.jobs.targets import unpivot_targets, get_existing_targets
from loadquay.scratch import create_scratch_dataset, new_scratch_path
from loadquay.sinks.incremental import BATCH_COLUMN
from loadquay.sources.tables import table_path, register_table_view
from loadquay.streaming import landing, people
from loadquay.streaming.runner import StreamOptions


def stream_ingest_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed lines as a stream and return all values written to the target tables."""
    dataset = create_scratch_dataset(spark, "landed")
    lines_path = table_path(data_dir, "landing_lines")
    registry = _registry(spark, data_dir)
    landing.stream_ingest(
        spark, lines_path, registry, dataset, _stream_options(spark)
    ).awaitTermination()
    targets = get_existing_targets(spark.table(registry), dataset)
    return unpivot_targets(spark, dataset, targets).drop("run_id")


def stream_reject_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the rate of malformed lines per table and export date as files land."""
    table = f"{create_scratch_dataset(spark, 'monitor')}.reject_rates"
    lines_path = table_path(data_dir, "landing_lines")
    registry = _registry(spark, data_dir)
    landing.stream_reject_rates(
        spark, lines_path, registry, table, _stream_options(spark)
    ).awaitTermination()
    return spark.table(table)


def stream_enrich_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich incoming email records with the first known job."""
    table = f"{create_scratch_dataset(spark, 'enriched')}.emails"
    lines_path = table_path(data_dir, "email_lines")
    jobs_view = register_table_view(spark, data_dir, "people")
    people.stream_enrich(
        spark, lines_path, jobs_view, table, _stream_options(spark)
    ).awaitTermination()
    return spark.table(table).drop(BATCH_COLUMN)


def stream_upsert_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest job for each name. Late-arriving files never overwrite newer records."""
    table = f"{create_scratch_dataset(spark, 'jobs')}.latest_jobs"
    lines_path = table_path(data_dir, "job_lines")
    people.stream_latest_jobs(
        spark, lines_path, table, _stream_options(spark)
    ).awaitTermination()
    return spark.table(table)


def stream_merge_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge three independently arriving feeds into one contact row per name."""
    table = f"{create_scratch_dataset(spark, 'contacts')}.contacts"
    paths = [
        table_path(data_dir, f"{feed}_lines") for feed in ("email", "phone", "address")
    ]
    people.stream_contacts(
        spark, *paths, table, _stream_options(spark)
    ).awaitTermination()
    return spark.table(table)


def stream_drop_repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the warehouse entries, dropping duplicates caused by retries."""
    table = f"{create_scratch_dataset(spark, 'people')}.entries"
    entries_path = table_path(data_dir, "people")
    people.stream_new_entries(
        spark, entries_path, table, _stream_options(spark)
    ).awaitTermination()
    return spark.table(table).drop(BATCH_COLUMN)


def _registry(spark: SparkSession, data_dir: str) -> str:
    return register_table_view(spark, data_dir, "schema_registry")


def _stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoint=new_scratch_path(spark, "stream"))
