"""Declared table schemas: ordered fields with warehouse type names such as INTEGER or NUMERIC."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from loadquay.errors import SchemaMismatchError


@dataclass(frozen=True)
class Field:
    """A column definition in a declared schema."""

    name: str
    type: str = "STRING"
    required: bool = False
    description: str | None = None

    @property
    def metadata(self) -> dict[str, str]:
        """Column metadata that the catalog shows as the column's description."""
        return {"comment": self.description or f"{DESCRIPTION_PREFIX}{self.name}"}


Schema = Sequence[Field]

# The prefix for default column descriptions, and the ingestion timestamp column.
DESCRIPTION_PREFIX = "Field "
LOAD_TIME_FIELD = Field("_RAWTIMESTAMP", "TIMESTAMP", description="Injected timestamp")


def parse_schema(schema: str | Schema) -> Schema:
    """Parse a schema in any supported format into its fields.

    ``schema`` is a sequence of fields, a compact string such as ``"id:NUMERIC,name:STRING"``, or
    a JSON list of objects with ``name``, ``type`` and optionally ``mode`` and ``description``.
    """
    if not isinstance(schema, str):
        return tuple(schema)
    if schema.lstrip().startswith("["):
        return tuple(_parse_json_field(entry) for entry in json.loads(schema))
    entries = (entry.partition(":") for entry in schema.split(","))
    return tuple(
        Field(name.strip(), type_name.strip() or "STRING")
        for name, _, type_name in entries
    )


def field_names(schema: Schema) -> list[str]:
    """Return the column names in declared order."""
    return [field.name for field in schema]


def _parse_json_field(entry: dict[str, str]) -> Field:
    mode = entry.get("mode", "NULLABLE")
    if mode not in ("NULLABLE", "REQUIRED"):
        raise SchemaMismatchError(
            f"field {entry['name']!r} has the unsupported mode {mode!r}"
        )
    return Field(
        entry["name"], entry["type"], mode == "REQUIRED", entry.get("description")
    )
