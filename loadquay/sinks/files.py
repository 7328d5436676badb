"""Sharded text output. A folder that already exists is an error and is never overwritten."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadquay.functions.delimited import format_csv_record
from loadquay.names import quoted
from loadquay.operators.projection import LOSSLESS_JSON


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON Lines, preserving nulls and escaping line breaks."""
    df.write.options(**LOSSLESS_JSON).json(path)


def read_json_lines(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read the output of :func:`write_json_lines`, failing on any malformed record."""
    return spark.read.options(**LOSSLESS_JSON).json(
        path, schema=schema, mode="FAILFAST"
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as UTF-8 CSV without a header, quoting only where needed."""
    df.select(
        format_csv_record([F.col(quoted(name)) for name in df.columns])
    ).write.text(path)
