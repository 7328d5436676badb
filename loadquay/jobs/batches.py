"""Shared write path for ingest jobs: an all-or-nothing write of one batch to multiple tables.

Lines are parsed once into scratch storage, and each target table is validated against its registry
entry. Rows are then staged, invisible to readers. Only after staging completes are tables created
or altered and the batch published. Each table has one partition per batch, so runs, resumable
ingests and streams can share a dataset.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadquay.errors import SchemaMismatchError
from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.jobs.evolution import Migration, plan_migration
from loadquay.jobs.targets import (
    LINEAGE_COLUMNS,
    WARNINGS_COLUMN,
    TargetTable,
    catalog_name,
    find_targets,
)
from loadquay.operators.coercion import (
    WARNING_TYPE,
    coerce_with_warnings,
    resolve_load_time,
    stamp_load_time,
)
from loadquay.operators.conform import bind_by_position
from loadquay.operators.parsing import split_lines
from loadquay.operators.routing import (
    WELL_FORMED_CONDITION,
    with_registry_entry,
    with_table_name,
)
from loadquay.schema import LOAD_TIME_FIELD
from loadquay.scratch import Workspace, staged
from loadquay.session import create_local_dataframe, run_concurrently
from loadquay.sinks.incremental import publish_batch, drop_batch_partition, write_batch
from loadquay.sinks.tables import append_table, new_version_id, version_folder
from loadquay.sources.lines import close_gaps, compute_split_offsets, with_scan_columns

logger = logging.getLogger(__name__)

# Routed table names never contain underscores, so these cannot collide with a target table.
REJECTS_TABLE = "ingest_rejects"
WARNINGS_TABLE = "ingest_warnings"
CHANGES_TABLE = "ingest_schema_changes"

_CHANGES_SCHEMA = (
    "table_name string, column_name string, change string, old_type string, new_type string, "
    "refused boolean"
)
# The fields array mixes values from all columns, so dictionary encoding is not worth the cost.
_STAGING_OPTIONS = {"parquet.enable.dictionary#fields.list.element": "false"}


@dataclass(frozen=True)
class ConversionConfig:
    """Type conversion and load timestamp settings for a batch.

    The batch fails if a table's registry entry conflicts with its existing schema. With
    ``skip_conflicts``, only that table is skipped and ``ingest_schema_changes`` records the reason.
    """

    time_format: str = DEFAULT_TIME_FORMAT
    loaded_at: datetime | None = None
    skip_conflicts: bool = False


def ingest_lines(
    lines_df: DataFrame,
    registry_df: DataFrame,
    dataset: str,
    config: ConversionConfig = ConversionConfig(),
    batch: str | None = None,
    always: Sequence[TargetTable] = (),
) -> list[TargetTable]:
    """Stage lines with :func:`stage_lines`, publish them and return the target tables written.

    Passing a ``batch`` name makes the call idempotent: tables that already contain the batch keep
    their rows. Without one, a failure rolls back any partitions already published.
    """
    spark = lines_df.sparkSession
    version = new_version_id()
    targets = stage_lines(lines_df, registry_df, dataset, version, config, always)
    tables = get_batch_tables(dataset, [target.table_name for target in targets])
    try:
        publish(spark, tables, batch or version, version)
    except Exception:
        for table in [] if batch else tables:
            drop_batch_partition(spark, table, version)
        raise
    logger.info("ingested %d tables into %s", len(targets), dataset)
    return targets


def stage_lines(
    lines_df: DataFrame,
    registry_df: DataFrame,
    dataset: str,
    version: str,
    config: ConversionConfig = ConversionConfig(),
    always: Sequence[TargetTable] = (),
) -> list[TargetTable]:
    """Route, validate, convert and timestamp lines, then stage them unpublished under ``version``.

    Lines are parsed without a shuffle into a scratch table partitioned by target, which avoids
    rescanning the input for each table. Returns the targets that received rows, plus those listed
    in ``always``.
    """
    spark = lines_df.sparkSession
    loaded_at = resolve_load_time(config.loaded_at)
    validated_df = _validate_lines(lines_df, registry_df)
    with staged(validated_df, ["slot"], **_STAGING_OPTIONS) as validated_df, Workspace(
        spark
    ) as workspace:
        routed_targets, offsets_df = run_concurrently(
            spark,
            [
                partial(
                    find_targets, registry_df, validated_df.filter("slot IS NOT NULL")
                ),
                partial(workspace.store, compute_split_offsets(validated_df)),
            ],
        )
        validated_df = close_gaps(validated_df, offsets_df)
        targets = dict.fromkeys([*always, *routed_targets])
        planned = run_concurrently(
            spark, [partial(plan_migration, spark, dataset, t) for t in targets]
        )
        migrations = _filter_compatible_migrations(planned, config.skip_conflicts)
        folders = [
            version_folder(spark, migration.table, version) for migration in migrations
        ]

        def stage_target(migration: Migration, folder: str) -> StructType:
            typed_df = _build_typed_rows(
                validated_df, migration, config.time_format, loaded_at
            )
            typed_df.write.parquet(folder)
            return typed_df.drop(WARNINGS_COLUMN).schema

        def stage_report(df: DataFrame, table: str) -> None:
            write_batch(stamp_load_time(df, loaded_at), f"{dataset}.{table}", version)

        write_tasks = [
            partial(stage_target, *args) for args in zip(migrations, folders)
        ]
        schemas = run_concurrently(spark, write_tasks)
        reports = {
            REJECTS_TABLE: validated_df.filter("slot IS NULL").select(
                *LINEAGE_COLUMNS, "table_name", "reject.*"
            ),
            WARNINGS_TABLE: _read_staged_warnings(spark, folders),
        }
        run_concurrently(
            spark, [partial(stage_report, df, table) for table, df in reports.items()]
        )
    run_concurrently(
        spark,
        [partial(m.apply, spark, schema) for m, schema in zip(migrations, schemas)],
    )
    _log_schema_changes(spark, dataset, planned, loaded_at)
    return [migration.target for migration in migrations]


def get_batch_tables(dataset: str, table_names: Sequence[str]) -> list[str]:
    """Return qualified names for the target tables, then the warnings and rejects tables."""
    tables = [*map(catalog_name, table_names), WARNINGS_TABLE, REJECTS_TABLE]
    return [f"{dataset}.{table}" for table in tables]


def publish(
    spark: SparkSession, tables: Sequence[str], batch: str, version: str
) -> None:
    """Publish a staged version to each table that does not already contain ``batch``."""
    run_concurrently(
        spark,
        [partial(publish_batch, spark, table, batch, version) for table in tables],
    )


def _validate_lines(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Set ``fields`` and the partition key ``slot`` on valid lines, and ``reject`` on the rest."""
    if "run_id" not in lines_df.columns:
        lines_df = lines_df.selectExpr("*", "bigint(NULL) AS run_id")
    if "line_base" not in lines_df.columns:
        lines_df = with_scan_columns(lines_df)
    return split_lines(with_registry_entry(lines_df, registry_df, "left")).selectExpr(
        *LINEAGE_COLUMNS,
        "line_base",
        "table_name",
        f"IF({WELL_FORMED_CONDITION}, fields, NULL) AS fields",
        f"""IF({WELL_FORMED_CONDITION}, NULL, struct(
                IF(column_names IS NULL, 'unregistered', 'malformed') AS reason,
                array_size(column_names) AS expected_fields,
                size(fields) AS found_fields,
                line
            )) AS reject""",
        f"IF({WELL_FORMED_CONDITION}, xxhash64(table_name), NULL) AS slot",
    )


def _filter_compatible_migrations(
    planned: Sequence[Migration], skip_conflicts: bool
) -> list[Migration]:
    for migration in planned:
        if migration.conflicts:
            message = (
                f"{migration.table} cannot take the new types of {migration.conflicts}"
            )
            if not skip_conflicts:
                raise SchemaMismatchError(message)
            logger.warning("%s and is left out", message)
    return [migration for migration in planned if not migration.conflicts]


def _build_typed_rows(
    validated_df: DataFrame, migration: Migration, time_format: str, loaded_at: datetime
) -> DataFrame:
    """Convert one table's lines to typed rows, with warnings in a column outside its schema."""
    table_name = F.lit(migration.target.table_name)
    table_df = validated_df.filter(
        (F.col("slot") == F.xxhash64(table_name)) & (F.col("table_name") == table_name)
    )
    timestamped_df = stamp_load_time(
        table_df.withColumnsRenamed(LINEAGE_COLUMNS), loaded_at
    )
    binding = bind_by_position([column.field for column in migration.incoming])
    column_names = [column.name for column in migration.incoming]
    metadata_cols = [LOAD_TIME_FIELD.name, *LINEAGE_COLUMNS.values()]
    return coerce_with_warnings(
        timestamped_df,
        binding,
        column_names,
        metadata_cols,
        WARNINGS_COLUMN,
        time_format,
    )


def _read_staged_warnings(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    schema = "_run_id bigint, _file_name string, _line_no bigint, _source string"
    staged_df = spark.read.schema(
        f"{schema}, {WARNINGS_COLUMN} array<{WARNING_TYPE}>"
    ).parquet(*folders)
    lines_df = with_table_name(staged_df.toDF(*LINEAGE_COLUMNS, WARNINGS_COLUMN))
    return lines_df.select(*LINEAGE_COLUMNS, "table_name", F.inline(WARNINGS_COLUMN))


def _log_schema_changes(
    spark: SparkSession, dataset: str, planned: Sequence[Migration], loaded_at: datetime
) -> None:
    changes = [
        (migration.target.table_name, *change, bool(migration.conflicts))
        for migration in planned
        for change in migration.changes
    ]
    if changes:
        changes_df = stamp_load_time(
            create_local_dataframe(spark, changes, _CHANGES_SCHEMA), loaded_at
        )
        append_table(changes_df.coalesce(1), f"{dataset}.{CHANGES_TABLE}")
