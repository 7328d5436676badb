"""Line-level reports on records that a load would reject, alter or could still recover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import (
    csv_fields,
    ends_inside_quotes,
    parse_header,
    split_on_commas,
)
from loadquay.functions.text import ascii_lower
from loadquay.operators.coercion import get_conversion_error
from loadquay.operators.parsing import (
    with_column_computed_once,
    drop_headers,
    split_lines,
)
from loadquay.operators.routing import (
    WELL_FORMED_CONDITION,
    parse_registered_lines,
    with_registry_entry,
    with_table_name,
)
from loadquay.operators.skew import balanced_join
from loadquay.sources.registry import parse_registry


def find_malformed_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the lines of registered tables that have too few or too many fields."""
    return (
        parse_registered_lines(lines, registry)
        .filter(f"NOT {WELL_FORMED_CONDITION}")
        .selectExpr(
            "file_name",
            "line_no",
            "table_name",
            "size(column_names) AS expected_fields",
            "size(fields) AS found_fields",
            "line",
        )
    )


def check_field_counts(lines: DataFrame, expected_fields: int = 2) -> DataFrame:
    """Check, per file, that every data line splits on commas into ``expected_fields`` fields."""
    is_invalid = f"line_no != 1 AND size(split(line, ',')) != {expected_fields}"
    return (
        lines.selectExpr(
            "file_name", "line_no", f"IF({is_invalid}, line_no, NULL) AS bad_line_no"
        )
        .groupBy("file_name")
        .agg(
            F.expr("count_if(line_no != 1) AS data_lines"),
            F.expr("count(bad_line_no) AS bad_lines"),
            F.expr("min(bad_line_no) AS first_bad_line_no"),
        )
        .selectExpr("*", "bad_lines = 0 AS passes")
    )


def reconcile_line_counts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Count each file's data lines as clean, defaulted, malformed or unregistered."""
    # Keep headers with a null status so that files without data lines still appear in the output.
    routed_df = with_registry_entry(lines, registry, "left")
    status_sql = f"""CASE WHEN line_no = 1 THEN NULL WHEN column_names IS NULL THEN 'unregistered'
                    WHEN {WELL_FORMED_CONDITION} THEN 'loaded' ELSE 'malformed' END"""
    fields_df = (
        with_column_computed_once(routed_df, "fields", csv_fields(F.col("line")))
        .selectExpr("*", f"{status_sql} AS fate")
        .selectExpr(
            "*", "posexplode_outer(IF(fate = 'loaded', fields, NULL)) AS (place, text)"
        )
        .withColumn("fate", F.expr("IF(place > 0, NULL, fate)"))
        .withColumn(
            "problem",
            get_conversion_error(F.col("text"), F.expr("column_types[place]")),
        )
    )
    # Count a line with several invalid fields only once. One bitmap per 64 lines deduplicates
    # them without shuffling a row per line.
    defaulted_count_sql = (
        "bit_count(bit_or(IF(problem IS NULL, 0, shiftleft(1L, int(line_no & 63)))))"
    )
    statuses = ("loaded", "malformed", "unregistered")
    partial_counts_df = fields_df.groupBy(
        "file_name", "table_name", F.shiftright("line_no", 6)
    ).agg(
        F.expr(f"{defaulted_count_sql} AS spoilt"),
        *(F.expr(f"count_if(fate = '{s}') AS {s}") for s in statuses),
    )
    return partial_counts_df.groupBy("file_name", "table_name").agg(
        F.expr("sum(loaded + malformed + unregistered) AS data_lines"),
        F.expr("sum(loaded - spoilt) AS clean_lines"),
        F.expr("sum(spoilt) AS defaulted_lines"),
        F.expr("sum(malformed) AS malformed_lines"),
        F.expr("sum(unregistered) AS unregistered_lines"),
    )


def rejoin_multiline_records(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Reassemble records split across two lines by a newline inside a quoted field.

    Only the few candidate fragments are shuffled, keyed by the line number their record would
    start on, which avoids sorting large files.
    """
    head_start_no = F.when(ends_inside_quotes(F.col("line")), F.col("line_no"))
    tail_start_no = F.expr(f"IF({WELL_FORMED_CONDITION}, NULL, line_no - 1)")
    pairs_df = (
        parse_registered_lines(lines, registry)
        .withColumn("start_no", F.explode(F.array(head_start_no, tail_start_no)))
        .filter("start_no IS NOT NULL")
        .groupBy(
            "file_name", "start_no", "table_name", F.expr("size(column_names) AS width")
        )
        .agg(
            F.expr("max(IF(line_no = start_no, line, NULL)) AS head"),
            F.expr("max(IF(line_no > start_no, line, NULL)) AS tail"),
        )
        .dropna(subset=["head", "tail"])
    )
    # The newline is inside quotes, so a space in its place parses the same way.
    joined_line = F.concat_ws(" ", "head", "tail")
    is_complete = (
        F.size(csv_fields(joined_line)) == F.col("width")
    ) & ~ends_inside_quotes(joined_line)
    return pairs_df.filter(is_complete).select(
        "file_name",
        F.expr("start_no AS line_no"),
        "table_name",
        F.concat_ws("\n", "head", "tail").alias("record_text"),
    )


def repair_malformed_lines(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Recover the fields of malformed lines that have a harmless formatting error.

    ``repair`` identifies the error: ``trailing_commas`` if all extra fields are empty, or
    ``tab_separated`` if the field count is correct after replacing tabs with commas.
    """
    malformed_df = parse_registered_lines(lines, registry).filter(
        f"NOT {WELL_FORMED_CONDITION}"
    )
    reparsed_df = with_column_computed_once(
        malformed_df, "tab_fields", csv_fields(F.translate("line", "\t", ","))
    )
    repair_sql = """CASE WHEN array_max(slice(fields, width + 1, size(fields))) = ''
                         THEN 'trailing_commas'
                     WHEN size(tab_fields) = width THEN 'tab_separated' END"""
    return (
        reparsed_df.selectExpr("*", "size(column_names) AS width")
        .selectExpr("*", f"{repair_sql} AS repair")
        .filter("repair IS NOT NULL")
        .selectExpr(
            "file_name",
            "line_no",
            "table_name",
            "repair",
            "IF(repair = 'tab_separated', tab_fields, slice(fields, 1, width)) AS field_values",
        )
    )


def detect_repeated_headers(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Return data lines that match their table's column names, ignoring order and ASCII case.

    These headers come from concatenated files. They are well-formed, so ingest loads them as data.
    """
    declared_df = parse_registry(registry).select(
        "table_name",
        F.sort_array(F.transform("column_names", ascii_lower)).alias("declared"),
    )
    routed_df = balanced_join(
        with_table_name(drop_headers(lines)), declared_df, ["table_name"], "inner"
    )
    # Few lines contain a column name, so check for one before parsing.
    is_header = F.when(
        F.expr("contains(upper(line), upper(declared[0]))"),
        F.sort_array(parse_header(ascii_lower(F.col("line")))) == F.col("declared"),
    )
    return routed_df.filter(is_header).select(
        "file_name", "line_no", "table_name", "line"
    )


def find_split_mismatches(job_lines: DataFrame) -> DataFrame:
    """Return the ``name,job`` lines where a plain comma split and quote-aware parsing disagree."""
    # Both parsers agree on lines with no quotes and exactly one comma.
    candidates_df = job_lines.filter(
        """contains(line, '"') OR size(split(line, ',')) != 2"""
    )
    return (
        with_column_computed_once(
            split_lines(candidates_df), "plain", split_on_commas(F.col("line"))
        )
        .filter("size(fields) != 2 OR fields != slice(plain, 1, 2)")
        .selectExpr(
            "file_name",
            "line_no",
            "IF(size(fields) = 2, 'altered', 'malformed') AS finding",
            "get(plain, 0) AS plain_name",
            "get(plain, 1) AS plain_job",
            "IF(size(fields) = 2, get(fields, 0), NULL) AS csv_name",
            "IF(size(fields) = 2, get(fields, 1), NULL) AS csv_job",
        )
    )
