"""Scratch storage for intermediate results that survive executor loss.

All data is written to the shared folder configured in ``spark.checkpoint.dir``. The library
never falls back to a default location.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from loadquay.errors import LoadError
from loadquay.names import to_sql_literal, generate_unique_name
from loadquay.session import temporary_defaults
from loadquay.storage import remove_folder

# Environment variable for a local session that was started without ``spark.checkpoint.dir``.
LOCAL_SCRATCH_VARIABLE = "LOADQUAY_LOCAL_SCRATCH"

# Upstream shuffle files are no longer needed once the result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Small row groups limit writer memory and let a file of wide rows be split across tasks.
_ROW_GROUP_OPTIONS = {"parquet.block.size": str(16 << 20)}
# With one open writer per partition, a task avoids buffering and sorting its rows before writing.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def scratch_root(spark: SparkSession) -> str:
    """Return the configured shared scratch folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] == "local":
        root = os.environ.get(LOCAL_SCRATCH_VARIABLE)
    if not root:
        raise LoadError("set spark.checkpoint.dir to a folder that all executors share")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path without creating the folder."""
    return f"{scratch_root(spark)}/{generate_unique_name(prefix)}"


def create_scratch_dataset(spark: SparkSession, prefix: str) -> str:
    """Create an empty catalog database in the scratch folder and return its name."""
    name = generate_unique_name(prefix)
    location = f"{scratch_root(spark)}/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION {to_sql_literal(location)}")
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage with a reliable checkpoint."""
    scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back.

    Unlike a checkpoint, the result has accurate size statistics, so the optimizer can decide
    whether to broadcast it in a later join.
    """
    return _write_and_read(rows, new_scratch_path(rows.sparkSession, "rows"))


@contextmanager
def staged(
    rows: DataFrame, partition_by: Sequence[str] = (), **options: str
) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staging folder when the context exits.

    ``options`` are passed to the Parquet writer.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, "staged")
    try:
        yield _write_and_read(rows, folder, partition_by, **options)
    finally:
        remove_folder(spark, folder)


class Workspace:
    """Context manager that tracks a job's intermediate results and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.release(*self._folders)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` in a new scratch folder and clean up their shuffle files."""
        folder = new_scratch_path(self._spark, "work")
        try:
            with temporary_defaults(self._spark, _SHUFFLE_CLEANUP_SETTINGS):
                stored_df = _write_and_read(rows, folder)
        except Exception:
            remove_folder(self._spark, folder)
            raise
        self._folders[stored_df] = folder
        return stored_df

    def release(self, *dfs: DataFrame) -> None:
        """Delete the files of DataFrames returned by :meth:`store`. They must not be read again."""
        for df in dfs:
            remove_folder(self._spark, self._folders.pop(df))

    def result(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` if not already stored, and exclude them from workspace cleanup."""
        stored_df = rows if rows in self._folders else self.store(rows)
        del self._folders[stored_df]
        return stored_df


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` on the executors until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _write_and_read(
    rows: DataFrame, folder: str, partition_by: Sequence[str] = (), **options: str
) -> DataFrame:
    writer = rows.write.options(**{**_ROW_GROUP_OPTIONS, **options})
    with temporary_defaults(
        rows.sparkSession, _CONCURRENT_WRITER_SETTINGS if partition_by else {}
    ):
        writer.parquet(folder, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
