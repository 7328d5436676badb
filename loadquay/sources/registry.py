"""The schema registry: a table that declares the columns of every ingest target.

Each row has a ``table_name`` and ``columns_json``, a JSON object mapping column names to type names
in field order.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.schema import Schema

# Match a non-empty JSON object with only string values. ``from_json`` alone is too permissive: it
# coerces other values to strings and ignores trailing content.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1F]++|\\["\\/bfnrt]|\\u[0-9A-Fa-f]{4})*+"'
_MEMBER = f"{_SPACE}{_STRING}{_SPACE}:{_SPACE}{_STRING}{_SPACE}"
_OBJECT_OF_STRINGS = rf"\A{_SPACE}\{{{_MEMBER}(?:,{_MEMBER})*+\}}{_SPACE}\z"


def parse_registry(registry: DataFrame) -> DataFrame:
    """Return ``(table_name, column_names, column_types)`` for every valid registry entry.

    Entries that are null, malformed or empty, or that have duplicate column names, are dropped.
    """
    return (
        registry.filter(F.regexp("columns_json", F.lit(_OBJECT_OF_STRINGS)))
        .selectExpr(
            "table_name", "from_json(columns_json, 'map<string,string>') AS declared"
        )
        .selectExpr(
            "table_name",
            "map_keys(declared) AS column_names",
            "map_values(declared) AS column_types",
        )
        .filter("size(array_distinct(column_names)) = size(column_names)")
    )


def create_single_entry_registry(
    spark: SparkSession, table_name: str, schema: Schema
) -> DataFrame:
    """Return a registry that declares one table, for jobs that take an explicit schema."""
    columns_json = json.dumps({field.name: field.type for field in schema})
    return spark.sql(
        "SELECT :table_name AS table_name, :columns_json AS columns_json",
        args={"table_name": table_name, "columns_json": columns_json},
    )
