"""Schema evolution for target tables based on their registry entries.

Columns are matched by their exact declared name. An added column is null in existing rows, a removed
column is retained and is null in new rows, and INTEGER may widen to FLOAT. Any other change of type
name is a conflict. Planning only reads the catalog, so a load can validate all its tables first.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from loadquay.jobs.targets import (
    StoredColumn,
    TargetTable,
    build_columns_property,
    get_stored_columns,
)
from loadquay.sinks.incremental import BATCH_COLUMN, cast_table_columns
from loadquay.sinks.tables import add_columns, create_table, set_properties


@dataclass(frozen=True)
class Migration:
    """The schema changes required for ``table`` to accept the rows of ``target``.

    ``before`` holds the table's current columns and is empty if the table does not exist.
    """

    target: TargetTable
    table: str
    before: tuple[StoredColumn, ...]

    @property
    def incoming(self) -> list[StoredColumn]:
        """The declared columns in field order, with their stored names."""
        return self.target.columns(self.before)

    @property
    def changes(self) -> list[tuple[str, str, str | None, str | None]]:
        """Return ``(column_name, change, old_type, new_type)`` for each change to an existing table."""
        old_types, new_types = (
            {c.name: c.type for c in columns}
            for columns in (self.before, self.incoming)
        )
        types = (
            (
                (name, old_types.get(name), new_types.get(name))
                for name in old_types | new_types
            )
            if old_types
            else ()
        )
        return [
            (name, _classify_type_change(old, new), old, new)
            for name, old, new in types
            if old != new
        ]

    @property
    def conflicts(self) -> list[str]:
        """Return the names of columns with incompatible type changes."""
        return [name for name, change, *_ in self.changes if change == "conflict"]

    def apply(self, spark: SparkSession, write_schema: StructType) -> None:
        """Create or alter the table to accept rows with ``write_schema``. This is idempotent."""
        merged_columns = {
            column.name: column for column in (*self.before, *self.incoming)
        }
        properties = build_columns_property(merged_columns.values())
        if not self.before:
            schema = StructType(
                [*write_schema, StructField(BATCH_COLUMN, StringType())]
            )
            create_table(
                spark, self.table, schema, [BATCH_COLUMN], properties=properties
            )
        elif tuple(merged_columns.values()) != self.before:
            widened = [
                merged_columns[name]
                for name, change, *_ in self.changes
                if change == "widened"
            ]
            if widened:
                cast_table_columns(
                    spark, self.table, {c.stored_name: "double" for c in widened}
                )
            add_columns(spark, self.table, write_schema)
            set_properties(spark, self.table, properties)


def plan_migration(spark: SparkSession, dataset: str, target: TargetTable) -> Migration:
    """Plan a migration by comparing a target's schema with its table in ``dataset``."""
    table = target.in_dataset(dataset)
    return Migration(target, table, get_stored_columns(spark, table))


def _classify_type_change(old_type: str | None, new_type: str | None) -> str:
    if old_type is None:
        return "gained"
    if new_type is None:
        return "lost"
    return "widened" if (old_type, new_type) == ("INTEGER", "FLOAT") else "conflict"
