"""Parsers for person feeds, where each line has a name and one value, such as an email or job.

The name is the only join key shared by the feeds and the ``people`` table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import first_field
from loadquay.operators.parsing import (
    Dialect,
    parse_csv_records,
    drop_headers,
    split_records,
)
from loadquay.sources.lines import LINE_KEY, LINE_ORDER


def parse_feed_records(lines_df: DataFrame, value_col: str) -> DataFrame:
    """Parse a feed's well-formed CSV lines into ``name``, ``value_col`` and ordering columns."""
    return parse_csv_records(lines_df, ["name", value_col]).select(
        "name", value_col, *LINE_ORDER
    )


def parse_email_lines(
    lines_df: DataFrame,
    dialect: Dialect = Dialect.PLAIN,
    place: Sequence[str] = LINE_KEY,
) -> DataFrame:
    """Split each data line on commas into ``name`` and ``email``.

    ``place`` lists the source position columns to include in the result.
    """
    records_df = split_records(lines_df, ["name", "email"], dialect)
    return records_df.select(*place, "name", "email")


def extract_names(lines_df: DataFrame) -> DataFrame:
    """Extract ``name`` from each data line using the plain dialect, keeping ordering columns."""
    name = first_field(F.col("line"), strip_quotes=True)
    return drop_headers(lines_df).select(name.alias("name"), *LINE_ORDER)
