"""Target warehouse tables for ingestion, as defined by the schema registry."""

from __future__ import annotations

import hashlib
import json
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.errors import SchemaMismatchError
from loadquay.names import quoted, to_sql_literal
from loadquay.operators.joins import union_all
from loadquay.schema import DESCRIPTION_PREFIX, LOAD_TIME_FIELD, Field, Schema
from loadquay.sinks.incremental import BATCH_COLUMN
from loadquay.sinks.tables import table_exists, get_table_properties
from loadquay.sources.registry import parse_registry

# Lineage columns that trace a row to its load, mapped to their names in a target table.
LINEAGE_COLUMNS = {
    name: f"_{name}" for name in ("run_id", "file_name", "line_no", "source")
}
# Holds each row's conversion warnings. Present in the data files but not in the table schema.
WARNINGS_COLUMN = "_warnings"
# Table property that records the declared names and types of the stored columns.
COLUMNS_PROPERTY = "loadquay.columns"

# Value column and SQL template for each declared type when unpivoting; other types are text.
_CELL_VALUES = {
    "INTEGER": ("int_value", "{}"),
    "FLOAT": ("float_value", "{}"),
    "TIMESTAMP": ("time_value", "{}"),
    "DATETIME": (
        "time_value",
        "timestamp_seconds(bigint({} - TIMESTAMP_NTZ '1970-01-01'))",
    ),
}
_VALUE_TYPES = {
    "text_value": "string",
    "int_value": "bigint",
    "float_value": "double",
    "time_value": "timestamp",
}
_CELL_TYPES = {
    "run_id": "bigint",
    "file_name": "string",
    "line_no": "bigint",
    "column_name": "string",
    "table_name": "string",
    **_VALUE_TYPES,
}


class StoredColumn(NamedTuple):
    """A column's declared name, declared type and stored name."""

    name: str
    type: str
    stored_name: str

    @property
    def field(self) -> Field:
        """The column's field definition in the target table."""
        return Field(
            self.stored_name, self.type, description=f"{DESCRIPTION_PREFIX}{self.name}"
        )


@dataclass(frozen=True)
class TargetTable:
    """A registered table's routing name and declared schema."""

    table_name: str
    schema: Schema

    def in_dataset(self, dataset: str) -> str:
        """Return the fully qualified table name."""
        return f"{dataset}.{catalog_name(self.table_name)}"

    def columns(self, existing: Sequence[StoredColumn] = ()) -> list[StoredColumn]:
        """Assign each field a unique stored name, preserving those of ``existing`` columns.

        Spark column names are case-insensitive. A new field whose name is empty, or collides with
        another field or a metadata column, is suffixed with its position.
        """
        stored_names = {column.name: column.stored_name for column in existing}
        used_names = {
            "",
            BATCH_COLUMN,
            WARNINGS_COLUMN,
            LOAD_TIME_FIELD.name.lower(),
            *LINEAGE_COLUMNS.values(),
        }
        used_names.update(name.lower() for name in stored_names.values())
        for position, field in enumerate(self.schema, start=1):
            name = field.name
            while name.lower() in used_names:
                name = f"{name}_{position}"
            used_names.add(stored_names.setdefault(field.name, name).lower())
        return [StoredColumn(f.name, f.type, stored_names[f.name]) for f in self.schema]


def catalog_name(table_name: str) -> str:
    """Return the catalog name of a routed table.

    Lowercase alphanumeric names starting with a letter are unchanged. Any other name, such as
    ``meter.v2`` or ``Contacts``, is sanitized and given a hash suffix to avoid collisions.
    """
    if re.fullmatch(r"[a-z][a-z0-9]*", table_name):
        return table_name
    digest = hashlib.sha256(table_name.encode()).hexdigest()[:12]
    return "_".join(["t", *re.findall(r"[a-z0-9]+", table_name.lower()), digest])


def get_stored_columns(spark: SparkSession, table: str) -> tuple[StoredColumn, ...]:
    """Return the declared columns of a target table, or an empty tuple if it does not exist."""
    if not table_exists(spark, table):
        return ()
    encoded_columns = get_table_properties(spark, table).get(COLUMNS_PROPERTY)
    if encoded_columns is None:
        raise SchemaMismatchError(f"{table} was not created by an ingest")
    return tuple(
        StoredColumn(*column) for column in json.loads(bytes.fromhex(encoded_columns))
    )


def build_columns_property(columns: Iterable[StoredColumn]) -> dict[str, str]:
    """Serialize columns into the table property read by :func:`get_stored_columns`."""
    # Hex-encode the value because Spark would redact it if it contained "token" or "password".
    return {COLUMNS_PROPERTY: json.dumps(list(columns)).encode().hex()}


def find_targets(registry: DataFrame, routed: DataFrame) -> list[TargetTable]:
    """Return the registered tables among the ``table_name`` values of ``routed``."""
    routed_tables = routed.select("table_name").distinct()
    return _collect_targets(
        parse_registry(registry).join(routed_tables, "table_name", "semi")
    )


def get_existing_targets(registry: DataFrame, dataset: str) -> list[TargetTable]:
    """Return the registered tables that exist in a dataset."""
    exists = registry.sparkSession.catalog.tableExists
    targets = _collect_targets(parse_registry(registry))
    return [target for target in targets if exists(target.in_dataset(dataset))]


def unpivot_targets(
    spark: SparkSession, dataset: str, targets: Sequence[TargetTable]
) -> DataFrame:
    """Unpivot target tables into a common long format with one row per stored value.

    Exactly one of ``text_value``, ``int_value``, ``float_value`` and ``time_value`` is set.
    """
    empty_df = spark.range(0).selectExpr(
        *(f"{data_type}(NULL) AS {name}" for name, data_type in _CELL_TYPES.items())
    )
    return union_all(
        [empty_df, *(_unpivot_table(spark, dataset, target) for target in targets)]
    )


def read_lineage(
    spark: SparkSession, dataset: str, table_names: Iterable[str]
) -> DataFrame:
    """Return the ``table_name``, ``run_id``, ``file_name`` and ``source`` of every stored row."""
    column_types = {"run_id": "bigint", "file_name": "string", "source": "string"}
    null_exprs = (
        f"{data_type}(NULL) AS {name}" for name, data_type in column_types.items()
    )
    lineage_dfs = [spark.range(0).selectExpr("'' AS table_name", *null_exprs)]
    for table_name in table_names:
        if table_exists(spark, table := f"{dataset}.{catalog_name(table_name)}"):
            lineage_df = spark.table(table).selectExpr(
                *(f"{LINEAGE_COLUMNS[n]} AS {n}" for n in column_types)
            )
            lineage_dfs.append(lineage_df.withColumn("table_name", F.lit(table_name)))
    return union_all(lineage_dfs)


def _collect_targets(entries: DataFrame) -> list[TargetTable]:
    # Each target needs a separate write, so the list must be collected to the driver. It holds
    # only metadata and is bounded by the registry size.
    return [
        TargetTable(
            entry.table_name, tuple(map(Field, entry.column_names, entry.column_types))
        )
        for entry in sorted(entries.collect())
    ]


def _unpivot_table(spark: SparkSession, dataset: str, target: TargetTable) -> DataFrame:
    stack_args = []
    columns = get_stored_columns(spark, target.in_dataset(dataset))
    for column in columns:
        value_exprs = {
            name: f"{data_type}(NULL)" for name, data_type in _VALUE_TYPES.items()
        }
        value_column, template = _CELL_VALUES.get(column.type, ("text_value", "{}"))
        value_exprs[value_column] = template.format(quoted(column.stored_name))
        stack_args += [to_sql_literal(column.name), *value_exprs.values()]
    aliases = ", ".join(["column_name", *_VALUE_TYPES])
    return spark.table(target.in_dataset(dataset)).selectExpr(
        *(
            f"{stored_name} AS {name}"
            for name, stored_name in LINEAGE_COLUMNS.items()
            if name in _CELL_TYPES
        ),
        f"stack({len(columns)}, {', '.join(stack_args)}) AS ({aliases})",
        f"{to_sql_literal(target.table_name)} AS table_name",
    )
