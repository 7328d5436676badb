"""Plans that read or write plain text: splits, dumps and exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.functions.delimited import format_csv_record, first_field
from loadquay.jobs import export
from loadquay.operators.joins import union_all
from loadquay.operators.parsing import split_lines, split_rejects, field_count_error
from loadquay.operators.projection import join_text_columns
from loadquay.reports.lines import find_split_mismatches, check_field_counts
from loadquay.scratch import create_scratch_dataset, new_scratch_path
from loadquay.sinks.files import read_json_lines
from loadquay.sinks.tables import replace_table
from loadquay.sources.tables import read_table, table_path, register_table_view


def extract_first_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text before the first comma of every email line, including headers."""
    key = first_field(F.col("line")).alias("first_field")
    return read_table(spark, data_dir, "email_lines").select(
        "file_name", "line_no", key
    )


def check_strict_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which email files would fail strict field count validation, and on which line."""
    return check_field_counts(read_table(spark, data_dir, "email_lines"))


def split_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the per-line data loss from parsing the job files with a naive split."""
    return find_split_mismatches(read_table(spark, data_dir, "job_lines"))


def quarantine_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the malformed person feed lines, which merges and joins skip."""
    field_counts = {"email": 2, "job": 2, "phone": 2, "address": 2, "staff": 3}
    rejects = []
    for feed, field_count in field_counts.items():
        parsed_lines = split_lines(read_table(spark, data_dir, f"{feed}_lines"))
        _, malformed = split_rejects(parsed_lines, field_count_error(field_count))
        rejects.append(malformed.select(F.lit(feed).alias("feed"), "*"))
    table = f"{create_scratch_dataset(spark, 'feeds')}.quarantine"
    replace_table(union_all(rejects), table)
    return spark.table(table)


def select_text_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each warehouse record's string columns into one unquoted line."""
    return join_text_columns(read_table(spark, data_dir, "people"))


def export_people_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export names, jobs and emails as CSV files, and return the CSV record for each row."""
    people_view = register_table_view(spark, data_dir, "people")
    export_columns = ["name", "job", "email"]
    export.export_csv(
        spark, people_view, new_scratch_path(spark, "people_csv"), export_columns
    )
    record = format_csv_record([F.col(name) for name in export_columns])
    return spark.table(people_view).select("entry_id", record.alias("csv_record"))


def dump_query_result(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the warehouse's names and jobs as JSON Lines, and read the dump back."""
    output_dir = new_scratch_path(spark, "query_dump")
    people_view = register_table_view(spark, data_dir, "people")
    export.dump_query(spark, f"SELECT name, job FROM {people_view}", output_dir)
    return read_json_lines(spark, output_dir, "name string, job string")


def dump_cogroups_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump each name's emails and jobs as a JSON line, and return the sizes of both arrays."""
    output_dir = new_scratch_path(spark, "group_dump")
    people_view = register_table_view(spark, data_dir, "people")
    export.dump_groups(
        spark, table_path(data_dir, "email_lines"), people_view, output_dir
    )
    groups = read_json_lines(
        spark, output_dir, "name string, emails array<string>, jobs array<string>"
    )
    return groups.selectExpr(
        "name",
        "bigint(size(emails)) AS email_records",
        "bigint(size(jobs)) AS job_records",
    )


def inspect_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one audit row per warehouse record, with its job in a separate column."""
    table = f"{create_scratch_dataset(spark, 'audit')}.people_audit"
    export.audit_table(
        spark,
        register_table_view(spark, data_dir, "people"),
        "job",
        table,
        ["entry_id"],
    )
    return spark.table(table)
