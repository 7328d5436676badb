"""File- and run-level reports: run readiness, manifest gaps, late arrivals and duplicate files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.functions.times import delay_seconds, is_late, to_utc_date
from loadquay.operators.ordered import add_row_number
from loadquay.operators.parsing import drop_headers
from loadquay.operators.routing import get_requested_loads, with_table_name
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize

# Number of independent 64-bit hashes in a file's fingerprint.
_FINGERPRINT_PARTS = 4


def check_run_readiness(
    manifest: DataFrame, lines: DataFrame, registry: DataFrame
) -> DataFrame:
    """Report whether each run is ``ready`` or would ``abort``, and count its missing files."""
    landed_files = (
        lines.select("file_name").distinct().selectExpr("*", "true AS landed")
    )
    return (
        balanced_join(
            get_requested_loads(manifest, registry), landed_files, ["file_name"]
        )
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("count_if(NOT registered) AS unregistered_files"),
            F.expr("count_if(landed IS NULL) AS missing_files"),
            F.expr("min(IF(registered, NULL, table_name)) AS blocking_table"),
        )
        .selectExpr("*", "IF(unregistered_files > 0, 'abort', 'ready') AS status")
    )


def find_landing_gaps(manifest: DataFrame, lines: DataFrame) -> DataFrame:
    """List the files that are ``missing``, ``unlisted``, or ``relisted`` by several runs."""
    manifest_files = manifest.groupBy("file_name").agg(
        F.expr("count(DISTINCT run_id) AS run_count")
    )
    landed_files = lines.groupBy("file_name").agg(F.expr("count(*) AS line_count"))
    return (
        manifest_files.join(landed_files, "file_name", "full")
        .selectExpr(
            "file_name",
            """CASE WHEN line_count IS NULL THEN 'missing'
                    WHEN run_count IS NULL THEN 'unlisted'
                    WHEN run_count > 1 THEN 'relisted' END AS problem""",
            "coalesce(run_count, 0) AS run_count",
            "coalesce(line_count, 0) AS line_count",
        )
        .filter("problem IS NOT NULL")
    )


def count_late_deliveries(lines: DataFrame) -> DataFrame:
    """Count total and late-arriving files and lines per table and export day."""
    file_stats = lines.groupBy(
        "file_name", to_utc_date("exported_at").alias("export_day")
    ).agg(
        F.expr("count(*) AS line_count"),
        F.count_if(is_late("exported_at", "arrived_at")).alias("late_lines"),
        F.max(delay_seconds("exported_at", "arrived_at")).alias("delay"),
    )
    return (
        with_table_name(file_stats)
        .groupBy("table_name", "export_day")
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr("count_if(late_lines > 0) AS late_files"),
            F.expr("sum(line_count) AS line_count"),
            F.expr("sum(late_lines) AS late_lines"),
            F.expr("max(delay) AS max_delay_seconds"),
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """List files with the same data lines, in the same order, as a file that arrived earlier.

    Files are compared by a 256-bit fingerprint of all their data lines. It can be aggregated in
    any order, so no file has to be sorted or collected into a single task.
    """
    fingerprints = _fingerprint_files(lines)
    originals = (
        fingerprints.groupBy("data_lines", "fingerprint")
        .agg(
            F.expr("min(struct(arrived_at, file_name)).file_name AS original_file"),
            F.expr("count(*) AS copies"),
        )
        .filter("copies > 1")
    )
    return (
        balanced_join(fingerprints, originals, ["data_lines", "fingerprint"], "inner")
        .filter("file_name != original_file")
        .select("file_name", "original_file", "data_lines")
    )


def _fingerprint_files(lines: DataFrame) -> DataFrame:
    digests = lines.selectExpr(
        "file_name", "line_no", "arrived_at", "sha2(line, 256) AS digest"
    )
    fingerprints = materialize(
        digests.selectExpr("*", "nullif(line_no - 1, 0) AS place")
        .groupBy("file_name")
        .agg(
            F.expr("min(arrived_at) AS arrived_at"),
            F.expr("count(place) AS data_lines"),
            F.expr("min(place) != 1 OR max(place) != count(place) AS has_gaps"),
            _fingerprint(),
        )
        .filter("data_lines > 0")
    )
    files_with_gaps = fingerprints.filter("has_gaps").drop("fingerprint")
    if files_with_gaps.isEmpty():
        return fingerprints

    # Only files with gaps in their line numbers need a shuffle to compute line positions.
    lines_to_renumber = balanced_join(
        drop_headers(digests), files_with_gaps, ["file_name"], "semi"
    )
    renumbered = add_row_number(
        materialize(lines_to_renumber), "file_name", ["line_no"], "place"
    )
    recomputed = files_with_gaps.join(
        renumbered.groupBy("file_name").agg(_fingerprint()), "file_name"
    )
    return materialize(fingerprints.filter("NOT has_gaps").unionByName(recomputed))


def _fingerprint() -> Column:
    hash_exprs = (
        f"bit_xor(xxhash64({salt}, place, digest)) FILTER (WHERE place IS NOT NULL)"
        for salt in range(_FINGERPRINT_PARTS)
    )
    return F.expr(f"array({', '.join(hash_exprs)}) AS fingerprint")
