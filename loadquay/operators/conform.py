"""Strict schema enforcement for text records, with no default values filled in."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.errors import SchemaMismatchError
from loadquay.functions import notation
from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.names import quoted
from loadquay.schema import Field, Schema, field_names

# Each declared field, paired with its source string column.
Binding = Sequence[tuple[Field, Column]]


def read_value(
    text: Column, declared_type: str, time_format: str = DEFAULT_TIME_FORMAT
) -> Column:
    """Parse text as a declared type. Empty or invalid text becomes null, except for STRING."""
    match declared_type:
        case "STRING":
            return text
        case "INTEGER":
            return notation.to_integer(text)
        case "FLOAT":
            return notation.to_float(text)
        case "NUMERIC":
            return notation.to_decimal(text)
        case "DATE":
            return notation.to_date(text)
        case "DATETIME":
            return notation.to_datetime(text, time_format)
        case "TIMESTAMP":
            return notation.to_timestamp(text, time_format)
    raise SchemaMismatchError(f"unknown type {declared_type!r}")


def bind_by_position(schema: Schema) -> Binding:
    """Bind a schema to the ``fields`` array of split lines. Missing fields are null."""
    return [
        (field, F.expr(f"get(fields, {index})")) for index, field in enumerate(schema)
    ]


def bind_by_name(df: DataFrame, schema: Schema) -> Binding:
    """Bind a schema to the columns of ``df``. Missing fields are null.

    An undeclared column is an error, since its values would be silently dropped.
    """
    undeclared = [name for name in df.columns if name not in field_names(schema)]
    if undeclared:
        raise SchemaMismatchError(
            f"the schema does not declare the columns {undeclared}"
        )
    source_cols = {name: quoted(name) for name in df.columns}
    return [
        (field, F.expr(f"string({source_cols.get(field.name, 'NULL')})"))
        for field in schema
    ]


def build_typed_columns(binding: Binding) -> list[Column]:
    """Return the declared columns, parsed to their types and with field metadata attached."""
    return [
        read_value(text, field.type).alias(field.name, metadata=field.metadata)
        for field, text in binding
    ]


def first_value_error(binding: Binding) -> Column:
    """Return a record's first validation error message, or null if the record is valid."""
    errors = []
    for field, text in binding:
        if field.type != "STRING":
            is_invalid = (text != "") & F.isnull(read_value(text, field.type))
            errors.append(
                F.when(is_invalid, f"{field.name} is not a valid {field.type}")
            )
        if field.required:
            is_missing = F.isnull(read_value(text, field.type))
            errors.append(F.when(is_missing, f"{field.name} is required"))
    return F.coalesce(*errors, F.expr("string(NULL)"))


def cast_or_fail(df: DataFrame, binding: Binding) -> DataFrame:
    """Return the declared columns cast to their types. Any validation error fails the query."""
    error = first_value_error(binding)
    validated = df.filter(F.isnull(F.assert_true(F.isnull(error), error)))
    return validated.select(*build_typed_columns(binding))


def conform_to_schema(df: DataFrame, schema: Schema) -> tuple[DataFrame, DataFrame]:
    """Split text records into typed rows that conform to ``schema`` and rejected records.

    Rejected records keep their original values and gain a ``problem`` column.
    """
    binding = bind_by_name(df, schema)
    error = first_value_error(binding)
    valid_df = df.filter(F.isnull(error)).select(*build_typed_columns(binding))
    return valid_df, df.filter(F.isnotnull(error)).withColumn("problem", error)
