"""Config-driven ingestion: files are routed to tables by name, with schemas from the registry.

Well-formed lines are converted, timestamped and appended to ``<dataset>.<table>``. Rejected lines
are appended to ``<dataset>.ingest_rejects``, and values that fell back to a default to
``<dataset>.ingest_warnings``. These jobs are not idempotent, so a rerun appends duplicates. For
exactly-once loads, see :mod:`loadquay.jobs.resume`.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadquay import storage
from loadquay.errors import UnregisteredTableError
from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.functions.text import DEFAULT_ENCODING
from loadquay.jobs.batches import ConversionConfig, ingest_lines
from loadquay.jobs.targets import TargetTable
from loadquay.operators.routing import (
    find_aborted_runs,
    filter_lines_by_table,
    route_files,
    with_registry_entry,
)
from loadquay.operators.skew import balanced_join
from loadquay.schema import Schema, parse_schema
from loadquay.scratch import materialize
from loadquay.session import create_local_dataframe
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import scan_files, scan_lines
from loadquay.sources.registry import create_single_entry_registry

logger = logging.getLogger(__name__)

# Each job overwrites these two report tables with what it could not load.
ABORTED_TABLE = "ingest_aborted_runs"
MISSING_TABLE = "ingest_missing_files"

MANIFEST_SCHEMA = (
    "run_id bigint, file_name string, input_bucket string, input_path string"
)


def ingest_files(
    spark: SparkSession,
    bucket: str,
    files: Sequence[str],
    registry_table: str,
    dataset: str,
    folder: str | None = None,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> list[TargetTable]:
    """Ingest the listed files from a bucket, or from a folder in it, as a single run.

    If any file routes to an unregistered table, nothing is written.
    """
    registry = spark.table(registry_table)
    manifest = create_local_dataframe(
        spark, [(None, name, bucket, folder) for name in files], MANIFEST_SCHEMA
    )
    unregistered = with_registry_entry(manifest, registry, "anti").first()
    if unregistered:
        raise UnregisteredTableError(
            f"{unregistered.file_name} routes to the unregistered table {unregistered.table_name!r}"
        )
    lines = read_load_lines(
        filter_landed_loads(route_files(manifest), dataset), encoding=encoding
    )
    return ingest_lines(
        lines, registry, dataset, ConversionConfig(time_format, loaded_at)
    )


def ingest_runs(
    spark: SparkSession,
    manifest_table: str,
    registry_table: str,
    dataset: str,
    archive: str | None = None,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> list[TargetTable]:
    """Ingest all runs in a manifest in one pass, reading each file from its own bucket and folder.

    With ``archive``, files are read by name from that stored line table instead. A file listed by
    two runs is loaded twice, and unlisted files are not opened. A run with an unregistered table
    is skipped entirely without blocking the others.
    """
    registry = spark.table(registry_table)
    registered_loads = filter_registered_loads(
        spark.table(manifest_table), registry, dataset
    )
    lines = read_load_lines(
        filter_landed_loads(registered_loads, dataset, archive), archive, encoding
    )
    return ingest_lines(
        lines, registry, dataset, ConversionConfig(time_format, loaded_at)
    )


def ingest_folder(
    spark: SparkSession,
    landing_path: str,
    registry_table: str,
    dataset: str,
    run_id: int | None = None,
    skip_conflicts: bool = False,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> list[TargetTable]:
    """Ingest all files at a landing path using the current registry.

    Lines for unregistered tables are quarantined. An incompatible schema change fails the load;
    with ``skip_conflicts``, the affected table is reported and skipped instead.
    """
    lines = scan_lines(spark, landing_path, encoding, allow_empty=True)
    if run_id is not None:
        lines = lines.selectExpr("*", f"{run_id}L AS run_id")
    conversion_config = ConversionConfig(time_format, loaded_at, skip_conflicts)
    return ingest_lines(lines, spark.table(registry_table), dataset, conversion_config)


def ingest_table(
    spark: SparkSession,
    landing_path: str,
    table_name: str,
    schema: str | Schema,
    dataset: str,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> None:
    """Ingest all landed files that route to one table, using an explicit schema."""
    target = TargetTable(table_name, parse_schema(schema))
    registry = create_single_entry_registry(spark, table_name, target.schema)
    lines = scan_lines(spark, landing_path, encoding, [table_name], allow_empty=True)
    conversion_config = ConversionConfig(time_format, loaded_at)
    ingest_lines(
        filter_lines_by_table(lines, table_name),
        registry,
        dataset,
        conversion_config,
        always=[target],
    )


def filter_registered_loads(
    manifest: DataFrame, registry: DataFrame, dataset: str
) -> DataFrame:
    """Return ``(run_id, file_name, table_name, path)`` for runs whose tables are all registered.

    Overwrites ``<dataset>.ingest_aborted_runs`` with the remaining runs.
    """
    report_table = f"{dataset}.{ABORTED_TABLE}"
    replace_table(find_aborted_runs(manifest, registry), report_table)
    aborted_runs = manifest.sparkSession.table(report_table).select("run_id")
    return balanced_join(route_files(manifest), aborted_runs, ["run_id"], "anti")


def filter_landed_loads(
    loads: DataFrame, dataset: str, archive: str | None = None
) -> DataFrame:
    """Return the loads whose file exists, adding the ``source`` to read it from.

    Overwrites ``<dataset>.ingest_missing_files`` with the remaining loads.
    """
    spark = loads.sparkSession
    if archive:
        archived_files = (
            scan_lines(spark, archive)
            .selectExpr("file_name", "file_name AS source")
            .distinct()
        )
        resolved_loads = materialize(loads.join(archived_files, "file_name", "left"))
    else:
        # Spark plans a scan from a file list, so the paths must be collected to the driver.
        load_rows = loads.collect()
        sources = storage.resolve_existing_paths(
            spark, [load.path for load in load_rows]
        )
        rows = [(*load, source) for load, source in zip(load_rows, sources)]
        resolved_loads = create_local_dataframe(
            spark, rows, f"{loads.schema.toDDL()}, source string"
        )
    missing_loads = resolved_loads.filter("source IS NULL").select(*loads.columns)
    replace_table(missing_loads, f"{dataset}.{MISSING_TABLE}")
    if example := missing_loads.first():
        logger.warning(
            "%s has not landed; %s lists all such files", example.path, MISSING_TABLE
        )
    return resolved_loads.filter("source IS NOT NULL")


def read_load_lines(
    loads: DataFrame,
    archive: str | None = None,
    encoding: str = DEFAULT_ENCODING,
    table_names: Sequence[str] = (),
) -> DataFrame:
    """Read the files from :func:`filter_landed_loads`, returning each line once per run that loads it.

    Pass the loads' tables as ``table_names`` to prune other tables from an archive scan.
    """
    spark = loads.sparkSession
    if archive:
        lines = scan_lines(spark, archive, encoding, table_names)
        return balanced_join(
            lines, loads.select("file_name", "run_id"), ["file_name"], "inner"
        )
    lines = scan_files(
        spark, [row.source for row in loads.select("source").collect()], encoding
    )
    runs = loads.select("source", "run_id", "file_name")
    # No aggregation follows, so Spark automatically splits the skewed partition of a large file.
    return lines.drop("file_name").join(runs, "source")
