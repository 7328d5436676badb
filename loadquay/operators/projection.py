"""Whole-row projections for export and debugging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from loadquay.errors import SchemaMismatchError
from loadquay.functions.delimited import format_unquoted_record
from loadquay.names import quoted

# JSON options that preserve null fields and microsecond timestamp precision.
LOSSLESS_JSON = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_as_json() -> Column:
    """Serialize all columns of a row to a JSON object string."""
    return F.to_json(F.struct("*"), LOSSLESS_JSON)


def join_text_columns(df: DataFrame, output_col: str = "text_line") -> DataFrame:
    """Return a single column that concatenates all string columns, separated by commas."""
    string_cols = [
        F.col(quoted(f.name)) for f in df.schema if isinstance(f.dataType, StringType)
    ]
    return df.select(format_unquoted_record(string_cols).alias(output_col))


def audit_rows(df: DataFrame, column: str, keep_cols: Sequence[str] = ()) -> DataFrame:
    """Return each row's JSON ``contents``, its schema (``record_type``) and ``inspected_value``."""
    if column not in df.columns:
        raise SchemaMismatchError(
            f"cannot inspect {column!r}: the columns are {df.columns}"
        )
    record_type = ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)
    return df.select(
        *map(quoted, keep_cols),
        row_as_json().alias("contents"),
        F.lit(record_type).alias("record_type"),
        F.col(quoted(column)).alias("inspected_value"),
    )
