"""Create, replace and append to Parquet tables in the Spark catalog.

``mode("overwrite")`` truncates a table before the new data is written, so a failed job would leave
it empty, and it cannot overwrite a table that the job also reads. Instead, this module writes to a
new folder and then updates the table location. The previous folder is retained for in-flight
readers and for rollback; nothing in this module deletes data.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from loadquay import storage
from loadquay.errors import SchemaMismatchError
from loadquay.names import quoted, to_sql_literal, generate_unique_name
from loadquay.session import temporary_defaults

logger = logging.getLogger(__name__)

_VERSIONS_DIR = ".versions/"
_PROPERTY_PREFIX = "loadquay."


def new_version_id() -> str:
    """Return a unique name for a table version folder. Names sort by creation time."""
    return generate_unique_name(f"v{datetime.now(timezone.utc):%Y%m%d%H%M%S}")


def version_folder(spark: SparkSession, table: str, version: str) -> str:
    """Return the path of a table version, creating the table's database if needed."""
    database, _, name = table.rpartition(".")
    database = database or spark.catalog.currentDatabase()
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    location = unquote(spark.catalog.getDatabase(database).locationUri)
    return f"{location}/{name.strip('`').lower()}{_VERSIONS_DIR}{version}"


def list_superseded_folders(spark: SparkSession, table: str) -> list[str]:
    """List the version folders that a table no longer references, for a retention job to expire.

    Call this only when no job is writing to the table, as uncommitted versions are also listed.
    """
    active_paths = [
        describe_table(spark, table)["location"],
        *spark.table(table).inputFiles(),
    ]
    active_ids = {
        path.rpartition(_VERSIONS_DIR)[2].partition("/")[0] for path in active_paths
    }
    root = version_folder(spark, table, "")
    return [
        root + name
        for name in storage.list_folder(spark, root)
        if name not in active_ids
    ]


def describe_table(spark: SparkSession, table: str) -> dict[str, Any]:
    """Return a table's catalog metadata, such as its provider, location and properties."""
    return json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {table} AS JSON").first()[0])


def get_table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """Return the table properties set by this library."""
    properties = describe_table(spark, table).get("table_properties", {})
    return {
        key: value
        for key, value in properties.items()
        if key.startswith(_PROPERTY_PREFIX)
    }


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table exists, completing an interrupted :func:`redefinition` if needed."""
    if spark.catalog.tableExists(table):
        return True
    if spark.catalog.tableExists(_successor_table_name(table)):
        spark.sql(f"ALTER TABLE {_successor_table_name(table)} RENAME TO {table}")
        return True
    return False


@contextmanager
def redefinition(spark: SparkSession, table: str) -> Iterator[str]:
    """Yield a staging name for a replacement table, and swap that table in on exit.

    Use this for changes that take more than one statement. Readers see the complete old or new
    table, or briefly no table. Both tables must be external so that no files are deleted.
    """
    if describe_table(spark, table)["type"] != "EXTERNAL":
        raise SchemaMismatchError(f"{table} was not created by this library")
    spark.sql(f"DROP TABLE IF EXISTS {_successor_table_name(table)}")
    yield _successor_table_name(table)
    spark.sql(f"DROP TABLE {table}")
    table_exists(spark, table)


def create_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    location: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create a table with the columns and column comments of ``schema`` if it does not exist."""
    if table_exists(spark, table):
        return
    if location is None:
        location = version_folder(spark, table, new_version_id())
        storage.make_folder(spark, location)
    clauses = [
        f"CREATE TABLE {table} ({', '.join(map(_column_ddl, schema))}) USING parquet"
    ]
    if partition_by:
        clauses.append(f"PARTITIONED BY ({', '.join(map(quoted, partition_by))})")
    if properties:
        clauses.append(_properties_ddl(properties))
    spark.sql(" ".join([*clauses, f"LOCATION {to_sql_literal(location)}"]))


def add_columns(spark: SparkSession, table: str, schema: StructType) -> None:
    """Add the columns of ``schema`` that are missing from a table. Existing rows get nulls."""
    existing = {name.lower() for name in spark.table(table).columns}
    if missing := [
        _column_ddl(field) for field in schema if field.name.lower() not in existing
    ]:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(missing)})")


def set_properties(
    spark: SparkSession, table: str, properties: Mapping[str, str]
) -> None:
    """Set the given table properties, leaving the others unchanged."""
    spark.sql(f"ALTER TABLE {table} SET {_properties_ddl(properties)}")


def bind_by_name(rows: DataFrame, schema: StructType) -> DataFrame:
    """Align ``rows`` to a target schema by column name, filling missing columns with nulls.

    Raises ``SchemaMismatchError`` if a column is not in the target or has a different type there.
    """
    target_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    dtypes = {name.lower(): dtype for name, dtype in rows.dtypes}
    mismatches = [
        f"{name} {dtype}"
        for name, dtype in dtypes.items()
        if target_types.get(name) != dtype
    ]
    if mismatches:
        raise SchemaMismatchError(f"the table has no columns {mismatches}")
    select_exprs = []
    for field in schema:
        name = field.name.lower()
        expr = (
            quoted(field.name)
            if name in dtypes
            else f"CAST(NULL AS {target_types[name]})"
        )
        select_exprs.append(f"{expr} AS {quoted(field.name)}")
    return rows.selectExpr(*select_exprs)


def replace_table(rows: DataFrame, table: str) -> None:
    """Replace the contents of a table with ``rows``, creating the table if needed.

    ``rows`` may be derived from the table itself. A failed write leaves the table unchanged. If the
    schema and layout match, the swap is a single catalog update. Otherwise the existing table is
    renamed to ``<table>_replaced_<id>`` and a new one is created in its place.
    """
    spark = rows.sparkSession
    folder = version_folder(spark, table, new_version_id())
    rows.write.parquet(folder)
    if not spark.catalog.tableExists(table):
        create_table(spark, table, rows.schema, location=folder)
    elif _has_matching_layout(table, rows):
        spark.sql(f"ALTER TABLE {table} SET LOCATION {to_sql_literal(folder)}")
        spark.catalog.refreshTable(table)
    else:
        _recreate_table(spark, table, rows.schema, folder)
    logger.info("%s now reads from %s", table, folder)


def append_table(rows: DataFrame, table: str, partition_by: Sequence[str] = ()) -> None:
    """Append rows by column name, creating the table if needed. Reruns append duplicates."""
    spark = rows.sparkSession
    create_table(spark, table, rows.schema, partition_by)
    aligned_df = bind_by_name(rows, spark.table(table).schema)
    if not partition_by:
        aligned_df.write.insertInto(table)
        return
    # Rebalance to write few files per partition while still splitting skewed partitions.
    # Opening files costs more than writing to them, so parallelize even small writes.
    with temporary_defaults(
        spark, {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"}
    ):
        aligned_df.hint("rebalance", *map(F.col, partition_by)).write.insertInto(table)


def _successor_table_name(table: str) -> str:
    return f"{table[:-1]}__successor`" if table.endswith("`") else f"{table}__successor"


def _properties_ddl(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{to_sql_literal(key)} = {to_sql_literal(value)}"
        for key, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _column_ddl(field: StructField) -> str:
    # Build the COMMENT clause manually because toDDL does not escape backslashes in comments.
    ddl = StructType().add(field.name, field.dataType).toNullable().toDDL()
    comment = field.metadata.get("comment")
    return f"{ddl} COMMENT {to_sql_literal(comment)}" if comment else ddl


def _has_matching_layout(table: str, rows: DataFrame) -> bool:
    metadata = describe_table(rows.sparkSession, table)
    return (
        metadata.get("provider", "").lower() == "parquet"
        and not metadata.get("partition_columns")
        and not metadata.get("bucket_columns")
        and rows.sparkSession.table(table).dtypes == rows.dtypes
    )


def _recreate_table(
    spark: SparkSession, table: str, schema: StructType, folder: str
) -> None:
    backup_table = generate_unique_name(f"{table}_replaced")
    spark.sql(f"ALTER TABLE {table} RENAME TO {backup_table}")
    try:
        create_table(spark, table, schema, location=folder)
    except BaseException:
        spark.sql(f"ALTER TABLE {backup_table} RENAME TO {table}")
        raise
    logger.warning("%s has changed shape; the old table is now %s", table, backup_table)
