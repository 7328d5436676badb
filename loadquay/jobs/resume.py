"""Resumable ingestion that loads each listed file exactly once per run.

Tables are processed in small batches. Each batch first stages its rows, invisible to readers. A
single catalog update then commits it to ``<dataset>.ingest_ledger``, marking its loads as complete.
Only then are its rows published to the tables. After an interruption at any point, a restart either
reprocesses an uncommitted batch or finishes publishing a committed one.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.functions.text import DEFAULT_ENCODING
from loadquay.jobs.batches import (
    ConversionConfig,
    get_batch_tables,
    publish,
    stage_lines,
)
from loadquay.jobs.ingest import (
    MISSING_TABLE,
    filter_registered_loads,
    filter_landed_loads,
    read_load_lines,
)
from loadquay.jobs.targets import TargetTable, find_targets, read_lineage
from loadquay.operators.skew import balanced_join
from loadquay.sinks.incremental import BATCH_COLUMN, append_once
from loadquay.sinks.tables import create_table, new_version_id, version_folder

logger = logging.getLogger(__name__)

LEDGER_TABLE = "ingest_ledger"

_LEDGER_SCHEMA = (
    "run_id bigint, file_name string, table_name string, path string, rows_appended bigint, "
    f"{BATCH_COLUMN} string"
)
_LOAD_KEY = ["run_id", "file_name", "path"]


def ingest_pending(
    spark: SparkSession,
    manifest_table: str,
    registry_table: str,
    dataset: str,
    archive: str | None = None,
    tables_per_batch: int = 16,
    max_tables: int | None = None,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> bool:
    """Ingest the manifest's loads that are not yet in the ledger, opening only their files.

    Files are read from their own bucket and folder, or by name from the line table ``archive``. A
    missing file is reported and stays pending. With ``max_tables`` the job stops after that many
    tables, for example to fit a batch window. Returns whether all landed files have been loaded.
    """
    ledger_table = f"{dataset}.{LEDGER_TABLE}"
    create_table(
        spark, ledger_table, StructType.fromDDL(_LEDGER_SCHEMA), [BATCH_COLUMN]
    )
    batch_no = _publish_last_batch(spark, dataset)

    registry = spark.table(registry_table)
    conversion_config = ConversionConfig(time_format, loaded_at)
    registered_loads = filter_registered_loads(
        spark.table(manifest_table), registry, dataset
    )
    pending_loads = filter_landed_loads(
        registered_loads.join(spark.table(ledger_table), _LOAD_KEY, "anti"),
        dataset,
        archive,
    )
    pending_targets = find_targets(registry, pending_loads)
    selected_targets = pending_targets[:max_tables]

    for start in range(0, len(selected_targets), tables_per_batch):
        targets = selected_targets[start : start + tables_per_batch]
        table_names = [target.table_name for target in targets]
        loads = pending_loads.filter(F.col("table_name").isin(table_names))
        lines = read_load_lines(loads, archive, encoding, table_names)
        batch_no += 1
        batch = f"{batch_no:09d}_{new_version_id()}"
        stage_lines(lines, registry, dataset, batch, conversion_config, always=targets)
        join_keys = (
            ["run_id", "file_name"] if archive else ["run_id", "file_name", "source"]
        )
        append_once(
            _build_ledger_entries(loads, join_keys, dataset, targets, batch),
            ledger_table,
            batch,
        )
        publish(spark, get_batch_tables(dataset, table_names), batch, version=batch)
        logger.info("finished batch %s: %s", batch, ", ".join(table_names))
    return len(selected_targets) == len(pending_targets)


def get_ledger_with_row_counts(spark: SparkSession, dataset: str) -> DataFrame:
    """Return the ledger with ``table_rows``, the actual row count of each load's target table.

    Files that are still missing are included with zero rows appended.
    """
    missing_loads = spark.table(f"{dataset}.{MISSING_TABLE}").selectExpr(
        "*", "0L AS rows_appended"
    )
    loads = (
        spark.table(f"{dataset}.{LEDGER_TABLE}")
        .drop(BATCH_COLUMN)
        .unionByName(missing_loads)
        .drop("path")
    )
    row_counts = (
        read_lineage(spark, dataset, _get_table_names(loads))
        .groupBy("table_name")
        .count()
    )
    return balanced_join(loads, row_counts, ["table_name"]).selectExpr(
        *loads.columns, "coalesce(count, 0) AS table_rows"
    )


def _build_ledger_entries(
    loads: DataFrame,
    join_keys: list[str],
    dataset: str,
    targets: Sequence[TargetTable],
    batch: str,
) -> DataFrame:
    """Build one ledger entry per load, with its row count from the batch's staged files."""
    spark = loads.sparkSession
    folders = [
        version_folder(spark, target.in_dataset(dataset), batch) for target in targets
    ]
    lineage_schema = "_run_id bigint, _file_name string, _source string"
    staged_df = spark.read.schema(lineage_schema).parquet(*folders)
    row_counts = (
        staged_df.toDF("run_id", "file_name", "source").groupBy(*join_keys).count()
    )
    return loads.join(row_counts, join_keys, "left").selectExpr(
        *_LOAD_KEY, "table_name", "coalesce(count, 0) AS rows_appended"
    )


def _publish_last_batch(spark: SparkSession, dataset: str) -> int:
    """Publish the last committed batch, the only one that may still be unpublished.

    Returns its batch number, or 0 if the ledger is empty.
    """
    ledger = spark.table(f"{dataset}.{LEDGER_TABLE}")
    batch = ledger.agg(F.max(BATCH_COLUMN)).first()[0]
    if batch is None:
        return 0
    table_names = _get_table_names(ledger.filter(F.col(BATCH_COLUMN) == batch))
    publish(spark, get_batch_tables(dataset, table_names), batch, version=batch)
    return int(batch.partition("_")[0])


def _get_table_names(ledger: DataFrame) -> list[str]:
    # The ledger only contains registered tables, so this collect is bounded by the registry size.
    return [row.table_name for row in ledger.select("table_name").distinct().collect()]
