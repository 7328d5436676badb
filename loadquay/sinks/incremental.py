"""Incremental table writes that can be retried without creating duplicates.

Each table must have only one writer at a time.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from loadquay.errors import SchemaMismatchError
from loadquay.names import quoted, to_sql_literal
from loadquay.operators.joins import deduplicate_by_key
from loadquay.operators.skew import get_shuffle_partitions
from loadquay.scratch import cached, staged
from loadquay.sinks.tables import (
    append_table,
    bind_by_name,
    create_table,
    describe_table,
    new_version_id,
    redefinition,
    table_exists,
    get_table_properties,
    version_folder,
)

# Partition columns for batch-append tables and upsert tables, respectively.
BATCH_COLUMN = "_batch"
BUCKET_COLUMN = "_bucket"

_BUCKETS_PROPERTY = "loadquay.buckets"


def write_batch(df: DataFrame, table: str, version: str) -> None:
    """Stage a batch for a table. It is not visible until :func:`publish_batch` is called."""
    spark = df.sparkSession
    table_schema = StructType([*df.schema, StructField(BATCH_COLUMN, StringType())])
    create_table(spark, table, table_schema, [BATCH_COLUMN])
    target_df = spark.table(table)
    if BATCH_COLUMN not in target_df.columns:
        raise SchemaMismatchError(f"{table} was not created for appending in batches")
    aligned_df = bind_by_name(df, target_df.drop(BATCH_COLUMN).schema)
    aligned_df.write.parquet(version_folder(spark, table, version))


def publish_batch(spark: SparkSession, table: str, batch: str, version: str) -> None:
    """Atomically publish staged rows as the table partition ``batch``."""
    _add_partitions(
        spark, table, BATCH_COLUMN, {batch: version_folder(spark, table, version)}
    )


def drop_batch_partition(spark: SparkSession, table: str, batch: str) -> None:
    """Drop a batch partition if it exists, without deleting its data files."""
    if table_exists(spark, table):
        spark.sql(
            f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({BATCH_COLUMN} = {to_sql_literal(batch)})"
        )


def replace_batch(spark: SparkSession, table: str, batch: str, location: str) -> None:
    """Atomically point an existing batch partition at a new location."""
    partition = f"PARTITION ({BATCH_COLUMN} = {to_sql_literal(batch)})"
    spark.sql(
        f"ALTER TABLE {table} {partition} SET LOCATION {to_sql_literal(location)}"
    )
    spark.catalog.refreshTable(table)


def append_once(df: DataFrame, table: str, batch: str) -> bool:
    """Atomically append ``df``, unless the table already contains ``batch``.

    Returns whether the rows were computed and appended.
    """
    spark = df.sparkSession
    if table_exists(spark, table):
        partitions_df = spark.sql(
            f"SHOW PARTITIONS {table} PARTITION ({BATCH_COLUMN} = {to_sql_literal(batch)})"
        )
        if partitions_df.first():
            return False
    version = new_version_id()
    write_batch(df, table, version)
    publish_batch(spark, table, batch, version)
    return True


def compact_earlier_batches(
    spark: SparkSession, table: str, batch: str, merge_after: int = 100
) -> None:
    """Compact earlier batches to limit partition growth in a streaming table.

    Batches are named ``<writer>_<number>``. Once ``merge_after`` batches from the same writer
    precede ``batch``, they are compacted into one. Compacted batches are merged recursively at the
    same threshold, so a row is rewritten a logarithmic number of times. ``batch`` itself is
    excluded because it is the only one that can be retried.
    """
    writer_id = batch.rpartition("_")[0]
    existing_batches = list_partition_values(spark, table)
    earlier_batches = [
        name
        for name in existing_batches
        if name.rpartition("_")[0] == writer_id and name != batch
    ]
    if len(earlier_batches) < merge_after:
        return
    target_df = spark.table(table)
    location = version_folder(spark, table, new_version_id())
    target_df.filter(F.col(BATCH_COLUMN).isin(earlier_batches)).drop(
        BATCH_COLUMN
    ).write.parquet(location)
    compacted_batch = f"merged-{earlier_batches[-1]}"
    retained_locations = get_partition_locations(spark, table, without=earlier_batches)
    _redefine_table(
        spark,
        table,
        target_df.schema,
        {**retained_locations, compacted_batch: location},
    )
    compact_earlier_batches(spark, table, compacted_batch, merge_after)


def cast_table_columns(
    spark: SparkSession, table: str, column_types: Mapping[str, str]
) -> None:
    """Rewrite a table with the given columns cast to new types, preserving its batch partitions."""
    target_df = spark.table(table)
    location = version_folder(spark, table, new_version_id())
    cast_df = target_df.select(
        *(
            F.col(quoted(field.name))
            .cast(column_types.get(field.name, field.dataType))
            .alias(field.name, metadata=field.metadata)
            for field in target_df.schema
        )
    )
    cast_df.write.partitionBy(BATCH_COLUMN).parquet(location)
    locations = {
        batch: f"{location}/{BATCH_COLUMN}={batch}"
        for batch in list_partition_values(spark, table)
    }
    _redefine_table(spark, table, cast_df.schema, locations)


def filter_new_rows(
    df: DataFrame,
    existing_df: DataFrame,
    keys: Sequence[str],
    content: str | None = None,
) -> DataFrame:
    """Return the rows of ``df`` whose ``keys`` are not in ``existing_df``.

    The query fails if a key already exists with a different value in the ``content`` column.
    """
    if content is None:
        return df.join(existing_df, list(keys), "anti").select(*map(quoted, df.columns))
    lookup_df = existing_df.select(*keys, F.struct(content).alias("_held"))
    message = F.concat_ws(" ", *keys, F.lit("is already stored with other content"))
    is_new = F.when(F.isnull("_held"), True).when(
        F.col("_held") == F.struct(content), False
    )
    new_df = df.join(lookup_df, list(keys), "left").filter(
        is_new.otherwise(F.raise_error(message))
    )
    return new_df.select(*map(quoted, df.columns))


def append_missing(
    df: DataFrame,
    table: str,
    keys: Sequence[str],
    date_column: str | None = None,
    content: str | None = None,
) -> None:
    """Append rows that are not yet in the table, as determined by :func:`filter_new_rows`.

    Existing files are never rewritten. If the table is partitioned by ``date_column``, only the
    partitions for dates in ``df`` are read, and only those with new rows get new files.
    """
    spark = df.sparkSession
    partition_by = [date_column] if date_column else []
    if not spark.catalog.tableExists(table):
        append_table(df, table, partition_by)
    elif date_column is None:
        append_table(filter_new_rows(df, spark.table(table), keys, content), table)
    else:
        with staged(df) as source_df:
            # Distinct dates are few enough to broadcast. The filter triggers dynamic partition pruning.
            dates_df = (
                source_df.select(date_column)
                .filter(f"{date_column} >= DATE '0001-01-01'")
                .distinct()
            )
            existing_df = spark.table(table).join(
                F.broadcast(dates_df), date_column, "semi"
            )
            append_table(
                filter_new_rows(source_df, existing_df, [date_column, *keys], content),
                table,
                partition_by,
            )


def upsert(
    changes: DataFrame,
    table: str,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Upsert full rows, at most one per key, into a table with one row per key.

    A change replaces the existing row unless that row is newer by ``order_by``, so the upsert is
    idempotent, even after an interrupted run. The table is hash-partitioned by key into
    ``buckets``, by default one per core of the cluster that creates it. Only buckets with changes
    are read and rewritten, and they are published atomically.
    """
    spark = changes.sparkSession
    buckets = _ensure_bucketed_table(spark, table, changes.schema, buckets)
    target_df = spark.table(table)
    key_hash = F.xxhash64(*keys)
    bucketed_df = changes.withColumn(
        BUCKET_COLUMN, F.pmod(key_hash, F.lit(buckets)).cast("int")
    )
    location = version_folder(spark, table, new_version_id())

    with cached(bind_by_name(bucketed_df, target_df.schema)) as source_df:
        affected_buckets = [
            str(row[0]) for row in source_df.select(BUCKET_COLUMN).distinct().collect()
        ]
        if not affected_buckets:
            return
        # Split buckets into slices so that parallelism is not limited by the bucket count.
        num_slices = buckets * math.ceil(get_shuffle_partitions(spark) / buckets)
        candidates_df = (
            target_df.filter(f"{BUCKET_COLUMN} IN ({', '.join(affected_buckets)})")
            .selectExpr("*", "false AS _is_change")
            .unionByName(source_df.selectExpr("*", "true AS _is_change"))
            .withColumn("_slice", F.pmod(key_hash, F.lit(num_slices)).cast("int"))
            .repartitionById(num_slices, "_slice")
        )
        merged_df = deduplicate_by_key(
            candidates_df, ["_slice", *keys], [*order_by, "_is_change"], last=True
        )
        merged_df.drop("_slice", "_is_change").write.partitionBy(BUCKET_COLUMN).parquet(
            location
        )
    locations = get_partition_locations(
        spark, table, BUCKET_COLUMN, without=affected_buckets
    )
    locations |= {
        bucket: f"{location}/{BUCKET_COLUMN}={bucket}" for bucket in affected_buckets
    }
    _redefine_table(spark, table, target_df.schema, locations)


def upsert_merge_on_read(
    changes: DataFrame, table: str, keys: Sequence[str], merge_after: int = 100
) -> None:
    """Upsert full rows, at most one per key, with write cost proportional to the changes.

    This suits frequent streaming micro-batches, each of which would rewrite every bucket with
    :func:`upsert`. Changes are appended as a batch to ``<table>_rows``, and ``table`` is a view of
    the latest row per key. After ``merge_after`` batches, they are compacted into one.
    """
    spark = changes.sparkSession
    backing_table = f"{table}_rows"
    earlier_batches = (
        list_partition_values(spark, backing_table)
        if spark.catalog.tableExists(backing_table)
        else []
    )
    batch_no = int(earlier_batches[-1]) + 1 if earlier_batches else 0
    batch = f"{batch_no:09d}"
    compacted_batch = f"{batch_no + 1:09d}"
    append_once(changes, backing_table, batch)

    window_spec = (
        f"PARTITION BY {', '.join(map(quoted, keys))} ORDER BY {BATCH_COLUMN} DESC"
    )
    spark.sql(f"""CREATE VIEW IF NOT EXISTS {table} AS
            SELECT * EXCEPT ({BATCH_COLUMN}, _place)
            FROM (SELECT *, row_number() OVER ({window_spec}) AS _place FROM {backing_table})
            WHERE _place = 1""")
    if len(earlier_batches) >= merge_after:
        # The compacted batch supersedes all others, so a failure before they are dropped is safe.
        append_once(spark.table(table), backing_table, compacted_batch)
        stale_partitions = ", ".join(
            f"PARTITION ({BATCH_COLUMN} = '{name}')"
            for name in [*earlier_batches, batch]
        )
        spark.sql(f"ALTER TABLE {backing_table} DROP {stale_partitions}")


def list_partition_values(spark: SparkSession, table: str) -> list[str]:
    """Return the sorted values of a table's single partition column from the catalog."""
    partitions = spark.sql(f"SHOW PARTITIONS {table}").collect()
    return sorted(row.partition.partition("=")[2] for row in partitions)


def get_partition_locations(
    spark: SparkSession,
    table: str,
    partition_column: str = BATCH_COLUMN,
    without: Collection[str] = (),
) -> dict[str, str]:
    """Map each partition value to its location, excluding the values in ``without``."""
    locations = {}
    for value in sorted(set(list_partition_values(spark, table)) - set(without)):
        partition = f"{table} PARTITION ({partition_column} = {to_sql_literal(value)})"
        locations[value] = describe_table(spark, partition)["location"]
    return locations


def _redefine_table(
    spark: SparkSession,
    table: str,
    schema: StructType,
    partition_locations: Mapping[str, str],
) -> None:
    """Replace a table's schema and partitions. The last column is the partition column."""
    partition_column = schema.names[-1]
    location = describe_table(spark, table)["location"]
    properties = get_table_properties(spark, table)
    with redefinition(spark, table) as new_table:
        create_table(spark, new_table, schema, [partition_column], location, properties)
        if partition_locations:
            _add_partitions(spark, new_table, partition_column, partition_locations)


def _ensure_bucketed_table(
    spark: SparkSession, table: str, schema: StructType, buckets: int | None
) -> int:
    """Create an upsert table if needed, and return the number of buckets it was created with."""
    initial_properties = {
        _BUCKETS_PROPERTY: str(buckets or spark.sparkContext.defaultParallelism)
    }
    table_schema = StructType([*schema, StructField(BUCKET_COLUMN, IntegerType())])
    create_table(
        spark, table, table_schema, [BUCKET_COLUMN], properties=initial_properties
    )
    properties = get_table_properties(spark, table)
    if _BUCKETS_PROPERTY not in properties:
        raise SchemaMismatchError(f"{table} was not created for upserts")
    return int(properties[_BUCKETS_PROPERTY])


def _add_partitions(
    spark: SparkSession,
    table: str,
    partition_column: str,
    partition_locations: Mapping[str, str],
) -> None:
    partitions = " ".join(
        f"PARTITION ({partition_column} = {to_sql_literal(value)}) LOCATION {to_sql_literal(location)}"
        for value, location in partition_locations.items()
    )
    spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partitions}")
