"""Lenient type coercion: empty or unparseable values are replaced with a fixed default.

No row is dropped and no result is null. For strict conversion that rejects invalid rows, see
:mod:`loadquay.operators.conform`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from loadquay.functions.notation import DEFAULT_TIME_FORMAT
from loadquay.functions.text import DEFAULT_ENCODING, decode_text
from loadquay.names import quoted, to_sql_literal
from loadquay.operators.conform import Binding, read_value
from loadquay.schema import LOAD_TIME_FIELD, Schema

# The Spark type and default value for each converted type. STRING passes through unchanged.
# Any other type name is unknown, and its values are stored as ''.
STORED_TYPES = {
    "INTEGER": "bigint",
    "FLOAT": "double",
    "TIMESTAMP": "timestamp",
    "DATETIME": "timestamp_ntz",
}
_DEFAULTS = {
    "INTEGER": "0L",
    "FLOAT": "0D",
    "TIMESTAMP": "TIMESTAMP_LTZ '1970-01-01 00:00:00Z'",
    "DATETIME": "TIMESTAMP_NTZ '1970-01-01 00:00:00'",
    "STRING": "''",
}
WARNING_TYPE = (
    "struct<column_name string, declared_type string, raw_value string, reason string>"
)


def coerce_value(
    text: Column, declared_type: str, time_format: str = DEFAULT_TIME_FORMAT
) -> Column:
    """Convert text to its declared type, falling back to that type's default."""
    if declared_type not in _DEFAULTS:
        return F.lit("")
    value = read_value(text, declared_type, time_format)
    return F.coalesce(value, F.expr(_DEFAULTS[declared_type]))


def coerce_columns(
    binding: Binding, time_format: str = DEFAULT_TIME_FORMAT
) -> list[Column]:
    """Return the declared columns, coerced to their types and with field metadata attached."""
    return [
        coerce_value(text, field.type, time_format).alias(
            field.name, metadata=field.metadata
        )
        for field, text in binding
    ]


def coerce_with_warnings(
    df: DataFrame,
    binding: Binding,
    labels: Sequence[str],
    keep: Sequence[str],
    warnings_col: str,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> DataFrame:
    """Return the coerced columns, the ``keep`` columns and a warnings array in ``warnings_col``.

    Each value is parsed once for both its column and its warning. ``labels`` are the column names
    reported in the warnings.
    """
    parse_exprs, columns, warnings = [], [], []
    for index, ((field, text), label) in enumerate(zip(binding, labels, strict=True)):
        raw = f"_raw_{index}"
        value = f"_value_{index}"
        is_known = field.type in _DEFAULTS
        parsed = (
            read_value(text, field.type, time_format)
            if is_known
            else F.expr("string(NULL)")
        )
        parse_exprs += [text.alias(raw), parsed.alias(value)]
        default = _DEFAULTS[field.type if is_known else "STRING"]
        column = F.expr(f"coalesce({value}, {default})")
        columns.append(column.alias(field.name, metadata=field.metadata))
        if field.type != "STRING":
            reason = "invalid" if is_known else "unknown_type"
            warning = f"struct({to_sql_literal(label)}, {to_sql_literal(field.type)}, {raw}, '{reason}')"
            warnings.append(
                f"IF({value} IS NULL AND {raw} != '', array({warning}), array())"
            )
    arrays = ", ".join(
        f"CAST({expr} AS array<{WARNING_TYPE}>)" for expr in warnings or ["array()"]
    )
    warnings_expr = F.expr(f"concat({arrays}) AS {warnings_col}")
    return df.select(*parse_exprs, *keep).select(*columns, *keep, warnings_expr)


def coerce_types(
    df: DataFrame,
    schema: Schema,
    encoding: str = DEFAULT_ENCODING,
    time_format: str = DEFAULT_TIME_FORMAT,
) -> DataFrame:
    """Coerce the string or binary columns named in ``schema``, leaving all others unchanged."""
    converted = {}
    for field in schema:
        text = F.col(quoted(field.name))
        if isinstance(df.schema[field.name].dataType, BinaryType):
            text = decode_text(text, encoding)
        converted[field.name] = coerce_value(text, field.type, time_format)
    return df.withColumns(converted)


def get_conversion_error(
    text: Column, declared_type: Column, time_format: str = DEFAULT_TIME_FORMAT
) -> Column:
    """Return why a non-empty value would be replaced: ``invalid``, ``unknown_type``, or null.

    The type is a column, so a single query plan can validate values from many tables.
    """
    error = F.when(text.isNull() | (text == "") | (declared_type == "STRING"), None)
    for type_name in STORED_TYPES:
        is_invalid = F.isnull(read_value(text, type_name, time_format))
        error = error.when(declared_type == type_name, F.when(is_invalid, "invalid"))
    return error.otherwise("unknown_type")


def find_conversion_warnings(
    df: DataFrame,
    schema: Schema,
    keep: Sequence[str],
    time_format: str = DEFAULT_TIME_FORMAT,
) -> DataFrame:
    """Return one row for each non-empty value that :func:`coerce_types` would replace.

    The result has the ``keep`` columns, then ``column_name``, ``declared_type``, ``raw_value``
    and ``reason``.
    """
    stack_args = ", ".join(
        f"{to_sql_literal(field.name)}, {to_sql_literal(field.type)}, string({quoted(field.name)})"
        for field in schema
    )
    unpivoted = df.selectExpr(
        *keep,
        f"stack({len(schema)}, {stack_args}) AS (column_name, declared_type, raw_value)",
    )
    reason = get_conversion_error(
        F.col("raw_value"), F.col("declared_type"), time_format
    )
    return unpivoted.withColumn("reason", reason).filter("reason IS NOT NULL")


def resolve_load_time(load_time: datetime | None = None) -> datetime:
    """Return ``load_time``, or the current time by default, truncated to whole seconds.

    A naive datetime is interpreted as UTC.
    """
    load_time = load_time or datetime.now(timezone.utc)
    return load_time.replace(microsecond=0, tzinfo=load_time.tzinfo or timezone.utc)


def stamp_load_time(df: DataFrame, load_time: datetime | None = None) -> DataFrame:
    """Add ``_RAWTIMESTAMP`` as a literal, so a retried task writes the same timestamp."""
    timestamp = F.timestamp_seconds(
        F.lit(int(resolve_load_time(load_time).timestamp()))
    )
    return df.select(
        "*", timestamp.alias(LOAD_TIME_FIELD.name, metadata=LOAD_TIME_FIELD.metadata)
    )
