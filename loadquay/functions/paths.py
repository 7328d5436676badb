"""Column expressions for building file paths and routing files to tables by name."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def routed_table(file_name: Column) -> Column:
    """Return the target table: the file name without its extension, up to the first underscore."""
    prefix = F.substring_index(file_name, "_", 1)
    stem = F.regexp_replace(file_name, r"\.[^./]*+\z", "")
    # This runs per line, so only apply the regex when the extension could start in the prefix.
    return F.when(prefix.contains("."), F.substring_index(stem, "_", 1)).otherwise(
        prefix
    )


def join_path(*segments: Column) -> Column:
    """Join path segments with single slashes.

    Null and empty segments are skipped. A segment with a leading slash discards all earlier ones.
    """

    def append_segment(path: Column, segment: Column) -> Column:
        return (
            F.when((path == "") | segment.startswith("/"), segment)
            .when(path.endswith("/"), F.concat(path, segment))
            .otherwise(F.concat_ws("/", path, segment))
        )

    return F.aggregate(
        F.filter(F.array(*segments), lambda x: x != ""), F.lit(""), append_segment
    )
