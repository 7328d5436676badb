"""Column mapping for landed files by header name instead of by position.

Header fields and registry columns are compared ignoring ASCII case only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import parse_header
from loadquay.functions.text import ascii_lower
from loadquay.operators.parsing import select_headers, split_lines
from loadquay.operators.routing import with_registry_entry
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize


class HeaderBindingResult(NamedTuple):
    """The result of :func:`bind_by_header`."""

    bound: DataFrame
    """``(file_name, line_no, table_name, field_values)``, in registry order."""
    skipped: DataFrame
    """``(file_name, table_name, reason, skipped_lines, first_line_no)``."""


def get_registered_headers(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the lowercased header fields ``found`` and registry columns ``declared`` per file."""
    return with_registry_entry(select_headers(lines), registry).select(
        "file_name",
        "table_name",
        parse_header(ascii_lower(F.col("line"))).alias("found"),
        F.transform("column_names", ascii_lower).alias("declared"),
    )


def bind_by_header(lines: DataFrame, registry: DataFrame) -> HeaderBindingResult:
    """Reorder the fields in each line of a registered table to match the registry's columns.

    Each column maps to the first header field with its name, or null if there is none. A file is
    skipped if its header is missing or matches no column. A line is skipped if its field count
    differs from the header's.
    """
    bindings = get_registered_headers(lines, registry).selectExpr(
        "file_name",
        "size(found) AS header_width",
        "transform(declared, name -> int(array_position(found, name)) - 1) AS sources",
    )
    registered = with_registry_entry(lines, registry, "semi")
    with_binding = balanced_join(registered, materialize(bindings), ["file_name"])
    validated = split_lines(with_binding).selectExpr(
        "*",
        """CASE WHEN sources IS NULL THEN 'no_header'
                WHEN array_max(sources) < 0 THEN 'no_column_bound'
                WHEN size(fields) != header_width THEN 'wrong_field_count' END AS reason""",
    )
    bound = validated.filter("reason IS NULL").selectExpr(
        "file_name",
        "line_no",
        "table_name",
        "transform(sources, source -> get(fields, source)) AS field_values",
    )
    skipped = (
        validated.filter("reason IS NOT NULL")
        .groupBy("file_name", "table_name", "reason")
        .agg(
            F.expr("count(*) AS skipped_lines"), F.expr("min(line_no) AS first_line_no")
        )
    )
    return HeaderBindingResult(bound, skipped)
