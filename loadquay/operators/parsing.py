"""Parse lines into records. Operators preserve the line table's columns and add their own."""

from __future__ import annotations

from collections.abc import Sequence
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import csv_fields, split_on_commas


class Dialect(str, Enum):
    """How a line is split into fields."""

    CSV = "csv"
    """Quote-aware: commas inside quoted fields are preserved."""
    PLAIN = "plain"
    """Strip all double quotes and split on every comma. Truncates quoted values with commas."""
    VERBATIM = "verbatim"
    """Split on every comma, treating double quotes as literal characters."""

    def split(self, line: Column) -> Column:
        """Return the fields of a line."""
        if self is Dialect.CSV:
            return csv_fields(line)
        return split_on_commas(line, strip_quotes=self is Dialect.PLAIN)


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the header of every file. Headers repeated later in a file are treated as data."""
    return lines.filter("line_no != 1")


def select_headers(lines: DataFrame) -> DataFrame:
    """Keep only the header of every file."""
    return lines.filter("line_no = 1")


def with_column_computed_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters and projections.

    Spark inlines a regular column's expression into every filter on it. It does not inline
    generators, so exploding a single-element array evaluates ``expr`` once per row.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def split_lines(lines: DataFrame, dialect: Dialect = Dialect.CSV) -> DataFrame:
    """Drop headers and split each data line into a ``fields`` array."""
    return with_column_computed_once(
        drop_headers(lines), "fields", dialect.split(F.col("line"))
    )


def bind_by_position(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Map ``fields`` to columns by position. Missing fields are null; extra ones are ignored."""
    return df.withColumns(
        {name: F.expr(f"get(fields, {index})") for index, name in enumerate(columns)}
    )


def has_field_count(num_fields: int) -> Column:
    """Check whether a split line has exactly ``num_fields`` fields."""
    return F.expr(f"size(fields) = {num_fields}")


def field_count_error(num_fields: int) -> Column:
    """Return an error message if a split line has the wrong field count, otherwise null."""
    message = f"concat('expected {num_fields} fields, found ', size(fields))"
    return F.expr(f"IF(size(fields) = {num_fields}, NULL, {message})")


def split_rejects(
    df: DataFrame, error: Column, keep_cols: Sequence[str] = ("file_name", "line_no")
) -> tuple[DataFrame, DataFrame]:
    """Separate parsed lines into valid rows, where ``error`` is null, and rejected rows.

    Rejected rows have ``keep_cols``, the error as ``problem``, and the raw ``line``.
    """
    validated = df.withColumn("problem", error)
    rejects = validated.filter("problem IS NOT NULL").select(
        *keep_cols, "problem", "line"
    )
    return validated.filter("problem IS NULL").drop("problem"), rejects


def parse_csv_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the well-formed CSV records: the data lines with exactly one field per column."""
    return bind_by_position(
        split_lines(lines).filter(has_field_count(len(columns))), columns
    ).drop("fields")


def split_records(
    lines: DataFrame,
    columns: Sequence[str],
    dialect: Dialect = Dialect.PLAIN,
    strict: bool = False,
) -> DataFrame:
    """Return one record per data line, regardless of its field count.

    With ``strict``, the query fails if a line does not have exactly one field per column.
    """
    parsed = split_lines(lines, dialect)
    if strict:
        message = F.concat_ws(
            ": ", "file_name", "line_no", field_count_error(len(columns))
        )
        parsed = parsed.filter(
            F.assert_true(has_field_count(len(columns)), message).isNull()
        )
    return bind_by_position(parsed, columns).drop("fields")
