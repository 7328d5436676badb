"""Jobs that load one input into one table with a declared schema.

The three file loads handle invalid lines differently: load them permissively, quarantine them, or
reject the whole file. Each reads its input once and overwrites the table. A failed run or an empty
input leaves the existing rows in place.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from loadquay.functions.notation import year_start
from loadquay.jobs.refusal import reject_invalid_files
from loadquay.operators.conform import (
    bind_by_position,
    conform_to_schema,
    build_typed_columns,
    cast_or_fail,
    first_value_error,
)
from loadquay.operators.joins import lookup
from loadquay.operators.parsing import (
    Dialect,
    split_lines,
    split_rejects,
    field_count_error,
)
from loadquay.schema import Schema, parse_schema
from loadquay.sinks.tables import append_table, replace_table
from loadquay.sources.lines import SCAN_POSITION, scan_lines, staged_scan

JOB_SCHEMA = "name:STRING,job:STRING"
STAFF_SCHEMA = "id:NUMERIC,name:STRING,job:STRING"


def load_plain(
    spark: SparkSession,
    input_path: str,
    output_table: str,
    schema: str | Schema = JOB_SCHEMA,
) -> None:
    """Load every data line, removing quotes and splitting on every comma.

    Missing fields are null and extra ones are dropped, so a quoted value ends at its first comma.
    """
    parsed_df = split_lines(scan_lines(spark, input_path), Dialect.PLAIN)
    replace_table(
        cast_or_fail(parsed_df, bind_by_position(parse_schema(schema))), output_table
    )


def load_csv(
    spark: SparkSession,
    input_path: str,
    output_table: str,
    schema: str | Schema = JOB_SCHEMA,
) -> None:
    """Parse lines as quote-aware CSV, load those that match the schema and quarantine the rest.

    Overwrites ``<output_table>_quarantine`` with the rejected lines.
    """
    binding = bind_by_position(parse_schema(schema))
    error = F.coalesce(field_count_error(len(binding)), first_value_error(binding))
    with staged_scan(spark, input_path) as (lines, renumber):
        valid_df, rejected_df = split_rejects(split_lines(lines), error, SCAN_POSITION)
        replace_table(
            renumber(rejected_df).drop("source"), f"{output_table}_quarantine"
        )
        replace_table(valid_df.select(*build_typed_columns(binding)), output_table)


def load_whole_files(
    spark: SparkSession,
    input_path: str,
    output_table: str,
    schema: str | Schema = STAFF_SCHEMA,
    strict: bool = False,
) -> None:
    """Load only the files in which every line, split on every comma, matches the schema exactly.

    Rejected files are listed in ``<output_table>_refused``; with ``strict`` they fail the job.
    """
    binding = bind_by_position(parse_schema(schema))
    error = F.coalesce(field_count_error(len(binding)), first_value_error(binding))
    with staged_scan(spark, input_path) as (lines, renumber):
        parsed_df = split_lines(lines, Dialect.PLAIN)
        valid_df = reject_invalid_files(
            parsed_df, error, renumber, output_table, strict
        )
        replace_table(valid_df.select(*build_typed_columns(binding)), output_table)


def load_birth_counts(
    spark: SparkSession,
    counts_table: str,
    states_table: str,
    output_table: str,
    strict: bool = False,
) -> None:
    """Load birth-name counts with the year as a date and the state's full name.

    A state code with multiple names resolves to the one that sorts first. An unmatched code gets
    a null name, or fails the job if ``strict`` is set.
    """
    states = spark.sql(f"SELECT state, state_name FROM {states_table}")
    enriched_df = lookup(
        spark.table(counts_table), states, "state", "state_name", strict=strict
    )
    year = year_start(F.col("year")).alias("year")
    replace_table(
        enriched_df.select(
            "state", "state_name", "gender", year, "name", "number", "created_date"
        ),
        output_table,
    )


def append_conformed(
    spark: SparkSession, source_table: str, output_table: str, schema: str | Schema
) -> None:
    """Conform a table of text records to a schema by column name and append the valid records.

    Records with an invalid value are appended to ``<output_table>_refused``.
    """
    valid_df, rejected_df = conform_to_schema(
        spark.table(source_table), parse_schema(schema)
    )
    append_table(rejected_df, f"{output_table}_refused")
    append_table(valid_df, output_table)
