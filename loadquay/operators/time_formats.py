"""Timestamp format detection per file and column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.notation import (
    localize_to_utc,
    parse_formatted_datetime,
    parse_standard_datetime,
)
from loadquay.operators.parsing import with_column_computed_once
from loadquay.operators.routing import extract_landed_cells
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize


def convert_by_detected_format(
    lines: DataFrame,
    registry: DataFrame,
    formats: Sequence[str],
    file_key: Sequence[str] = ("file_name",),
) -> DataFrame:
    """Parse each timestamp column of each file with the format that matches the most values.

    Ties go to the earlier format, so list month-first and day-first formats in the order the source
    systems prefer. Values that do not match the detected format fall back to the two standard
    formats, then to the Unix epoch. The result has one row per value, with the ``file_key``,
    ``line_no``, ``column_name``, ``time_format``, ``time_value`` and ``defaulted``.
    """
    if not formats:
        raise ValueError("at least one candidate format is needed")
    group_keys = [*file_key, "column_name"]
    text = F.col("text")
    time_cells = extract_landed_cells(lines, registry).filter(
        "declared_type IN ('TIMESTAMP', 'DATETIME')"
    )
    # Materialize every parse result so neither the lines nor the timestamps are parsed twice.
    parse_results = F.array(*(parse_formatted_datetime(text, fmt) for fmt in formats))
    parsed_df = materialize(
        with_column_computed_once(time_cells, "readings", parse_results).select(
            *group_keys,
            "line_no",
            "readings",
            parse_standard_datetime(text).alias("standard"),
        )
    )
    match_counts = F.array(
        *(F.count(F.get("readings", index)) for index in range(len(formats)))
    )
    detected_formats = materialize(
        parsed_df.groupBy(*group_keys)
        .agg(match_counts.alias("fits"))
        .select(
            *group_keys,
            F.expr("int(array_position(fits, array_max(fits))) - 1 AS choice"),
        )
    )
    parsed_time = F.coalesce(F.get("readings", "choice"), "standard")
    return balanced_join(parsed_df, detected_formats, group_keys).select(
        *file_key,
        "line_no",
        "column_name",
        F.get(F.lit(list(formats)), "choice").alias("time_format"),
        F.coalesce(localize_to_utc(parsed_time), F.timestamp_seconds(F.lit(0))).alias(
            "time_value"
        ),
        parsed_time.isNull().alias("defaulted"),
    )
