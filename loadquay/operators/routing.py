"""Route files to their target tables and parse their lines using the schema registry.

All tables share one query plan: the registry is joined to the lines, so the work does not grow with
the number of tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.paths import join_path, routed_table
from loadquay.operators.parsing import split_lines
from loadquay.operators.skew import balanced_join
from loadquay.sources.registry import parse_registry

# True when a split line has exactly one field per registry column.
WELL_FORMED_CONDITION = "size(fields) = size(column_names)"


def with_table_name(files: DataFrame) -> DataFrame:
    """Add ``table_name``, the table that each row's ``file_name`` routes to."""
    return files.withColumn("table_name", routed_table(F.col("file_name")))


def filter_lines_by_table(lines: DataFrame, table_name: str) -> DataFrame:
    """Keep only the lines from files that route to ``table_name``."""
    file_name = F.col("file_name")
    # The prefix check is redundant, but it is the only predicate that can be pushed down.
    return lines.filter(
        file_name.startswith(table_name) & (routed_table(file_name) == table_name)
    )


def route_files(manifest: DataFrame) -> DataFrame:
    """Return ``(run_id, file_name, table_name, path)`` for each distinct file in each run."""
    path = join_path(F.col("input_bucket"), F.col("input_path"), F.col("file_name"))
    files = manifest.select(
        "run_id", "file_name", "input_bucket", "input_path"
    ).distinct()
    return with_table_name(files).select(
        "run_id", "file_name", "table_name", path.alias("path")
    )


def with_registry_entry(
    files: DataFrame, registry: DataFrame, how: str = "inner"
) -> DataFrame:
    """Route each row's file and join its table's ``column_names`` and ``column_types``.

    ``inner`` keeps the rows of registered tables, ``anti`` the others, and ``left`` keeps all.
    """
    return balanced_join(
        with_table_name(files), parse_registry(registry), ["table_name"], how
    )


def parse_registered_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the data lines of registered tables, split into ``fields``."""
    return split_lines(with_registry_entry(lines, registry))


def explode_cells(df: DataFrame) -> DataFrame:
    """Explode well-formed lines into one ``(column_name, declared_type, text)`` row per field."""
    return df.selectExpr("*", "posexplode(fields) AS (place, text)").selectExpr(
        "* EXCEPT (fields, column_names, column_types, place)",
        "column_names[place] AS column_name",
        "column_types[place] AS declared_type",
    )


def extract_landed_cells(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return one row per field of every well-formed line of a registered table."""
    return explode_cells(
        parse_registered_lines(lines, registry).filter(WELL_FORMED_CONDITION)
    )


def get_requested_loads(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(run_id, file_name, table_name, registered)`` for each distinct file in each run."""
    files = manifest.select("run_id", "file_name").distinct()
    return with_registry_entry(files, registry, "left").selectExpr(
        "run_id", "file_name", "table_name", "column_names IS NOT NULL AS registered"
    )


def find_aborted_runs(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return ``(run_id, blocking_table)`` for runs that list a file for an unregistered table."""
    unregistered = with_registry_entry(
        manifest.select("run_id", "file_name"), registry, "anti"
    )
    return unregistered.groupBy("run_id").agg(
        F.expr("min(table_name) AS blocking_table")
    )
