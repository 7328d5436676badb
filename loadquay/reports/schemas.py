"""Reports that compare landed files with the schema registry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import parse_header
from loadquay.operators.coercion import STORED_TYPES
from loadquay.operators.conform import read_value
from loadquay.operators.headers import get_registered_headers
from loadquay.operators.joins import deduplicate_by_key
from loadquay.operators.parsing import select_headers, split_lines
from loadquay.operators.routing import with_registry_entry, with_table_name
from loadquay.operators.skew import balanced_join
from loadquay.schema import DESCRIPTION_PREFIX, LOAD_TIME_FIELD
from loadquay.scratch import materialize
from loadquay.sources.lines import LINE_ORDER
from loadquay.sources.registry import parse_registry

# Candidate types for schema inference, from most to least specific.
_CANDIDATE_TYPES = ("INTEGER", "FLOAT", "TIMESTAMP")


def describe_target_schemas(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return column positions, types and descriptions for the registered tables in a manifest.

    The load timestamp is the last column of every table.
    """
    target_tables_df = with_table_name(manifest).select("table_name").distinct()
    type_cases = " ".join(
        f"WHEN '{name}' THEN '{stored_type}'"
        for name, stored_type in STORED_TYPES.items()
    )
    return (
        parse_registry(registry)
        .join(target_tables_df, "table_name", "semi")
        .selectExpr(
            "*",
            f"posexplode(array_append(column_names, '{LOAD_TIME_FIELD.name}')) AS (place, name)",
        )
        .selectExpr(
            "*",
            f"coalesce(get(column_types, place), '{LOAD_TIME_FIELD.type}') AS declared_type",
        )
        .selectExpr(
            "table_name",
            "place + 1 AS column_no",
            "name AS column_name",
            "declared_type",
            f"CASE declared_type {type_cases} ELSE 'string' END AS stored_type",
            f"""IF(place < size(column_names), concat('{DESCRIPTION_PREFIX}', name),
                   '{LOAD_TIME_FIELD.description}') AS description""",
        )
    )


def find_unregistered_tables(manifest: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the manifest's target tables missing from the registry, each with an example file."""
    unregistered_df = with_registry_entry(
        manifest.select("file_name").distinct(), registry, "anti"
    )
    return unregistered_df.groupBy("table_name").agg(
        F.expr("count(*) AS file_count"), F.expr("min(file_name) AS example_file")
    )


def detect_header_drift(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Classify each file's header as ``same``, ``reordered``, ``absent`` or ``changed``."""
    return get_registered_headers(lines, registry).selectExpr(
        "file_name",
        "table_name",
        """CASE WHEN found = declared THEN 'same'
                WHEN sort_array(found) = sort_array(declared) THEN 'reordered'
                WHEN arrays_overlap(found, declared) THEN 'changed'
                ELSE 'absent' END AS status""",
        "size(filter(declared, name -> NOT array_contains(found, name))) AS missing_columns",
        "size(filter(found, name -> NOT array_contains(declared, name))) AS extra_fields",
    )


def infer_registry_entries(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Infer each unregistered table's schema from its earliest header and its field values."""
    unregistered_df = with_registry_entry(lines, registry, "anti")
    earliest_df = deduplicate_by_key(
        select_headers(unregistered_df), ["table_name"], LINE_ORDER
    )
    header = parse_header(F.col("line")).alias("header")
    headers_df = materialize(earliest_df.select("table_name", header))
    valid_counts = [
        F.count(read_value(F.col("text"), name)).alias(name)
        for name in _CANDIDATE_TYPES
    ]
    type_counts_df = (
        split_lines(
            balanced_join(with_table_name(lines), headers_df, ["table_name"], "inner")
        )
        .filter("size(fields) = size(header)")
        .selectExpr("table_name", "posexplode(fields) AS (place, text)")
        .filter("text != ''")
        .groupBy("table_name", "place")
        .agg(F.expr("count(*) AS filled"), *valid_counts)
    )
    type_cases = " ".join(f"WHEN `{name}` THEN '{name}'" for name in _CANDIDATE_TYPES)
    return (
        headers_df.selectExpr(
            "table_name", "posexplode(header) AS (place, column_name)"
        )
        .join(type_counts_df, ["table_name", "place"], "left")
        .selectExpr(
            "table_name",
            "place + 1 AS column_no",
            "column_name",
            f"CASE filled {type_cases} ELSE 'STRING' END AS proposed_type",
            "coalesce(filled, 0) AS filled_values",
        )
    )
