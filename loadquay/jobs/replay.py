"""Replay quarantined lines after a registry fix, without rereading the source files."""

from __future__ import annotations

import posixpath
from datetime import datetime

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.jobs.batches import (
    REJECTS_TABLE,
    ConversionConfig,
    get_batch_tables,
    publish,
    stage_lines,
)
from loadquay.jobs.targets import LINEAGE_COLUMNS, get_existing_targets
from loadquay.operators.routing import WELL_FORMED_CONDITION, parse_registered_lines
from loadquay.sinks.incremental import (
    BATCH_COLUMN,
    get_partition_locations,
    replace_batch,
    drop_batch_partition,
)
from loadquay.sinks.tables import new_version_id, version_folder


def replay_rejects(
    spark: SparkSession,
    registry_table: str,
    dataset: str,
    target_dataset: str | None = None,
    time_format: str = DEFAULT_TIME_FORMAT,
    loaded_at: datetime | None = None,
) -> None:
    """Move quarantined lines that now match their schema to their target tables.

    Lines are appended to the tables in ``target_dataset``, which defaults to ``dataset``. Each
    quarantine batch is replayed independently, and the final step replaces its partition with the
    remaining rejects. A replay interrupted before that step is rolled back and retried on the next
    run, so no line is lost or duplicated.
    """
    registry = spark.table(registry_table)
    quarantine_table = f"{dataset}.{REJECTS_TABLE}"
    dataset = target_dataset or dataset
    for quarantine_batch, location in get_partition_locations(
        spark, quarantine_table
    ).items():
        lines = (
            spark.table(quarantine_table)
            .filter(F.col(BATCH_COLUMN) == quarantine_batch)
            .select(*LINEAGE_COLUMNS, "line")
        )
        if (
            parse_registered_lines(lines, registry)
            .filter(WELL_FORMED_CONDITION)
            .isEmpty()
        ):
            continue
        replay_batch = f"replay_{posixpath.basename(location).replace('=', '_')}"
        version = new_version_id()
        existing_table_names = [
            target.table_name for target in get_existing_targets(registry, dataset)
        ]
        for table in get_batch_tables(dataset, existing_table_names):
            drop_batch_partition(spark, table, replay_batch)
        targets = stage_lines(
            lines, registry, dataset, version, ConversionConfig(time_format, loaded_at)
        )
        *tables, rejects_table = get_batch_tables(
            dataset, [target.table_name for target in targets]
        )
        publish(spark, tables, replay_batch, version)
        replace_batch(
            spark,
            quarantine_table,
            quarantine_batch,
            version_folder(spark, rejects_table, version),
        )
