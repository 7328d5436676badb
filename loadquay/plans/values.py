"""Plans that cast text to declared types or profile the raw values before casting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.functions.text import decode_with_fallback
from loadquay.jobs.load import append_conformed, load_birth_counts
from loadquay.operators.coercion import coerce_types, find_conversion_warnings
from loadquay.operators.time_formats import convert_by_detected_format
from loadquay.reports import columns
from loadquay.schema import parse_schema
from loadquay.scratch import create_scratch_dataset
from loadquay.sources.tables import (
    read_landed,
    read_table,
    read_tables,
    register_table_view,
)

RAW_READING_SCHEMA = parse_schema(
    "id_text:INTEGER,label_bytes:STRING,score_text:FLOAT,seen_text:TIMESTAMP,"
    "logged_text:DATETIME,active_text:BOOLEAN"
)
BIRTH_SCHEMA = parse_schema(
    "name:STRING,state:STRING,gender:STRING,year:INTEGER,number:NUMERIC,"
    "created_date:STRING,remark:STRING"
)
LEGACY_CODE_PAGES = ("windows-1252", "ISO-8859-15")
# Known upstream timestamp formats. If several match a file, the first listed takes precedence.
SENDER_TIME_FORMATS = (
    "%Y-%m-%d %H:%M:%S %Z",
    "%d-%b-%y %I:%M %p",
    "%B %d, %Y",
    "%Y-%m-%dT%H:%M:%S.%f",
    "%Y/%j",
    "%m/%d/%Y",
    "%d/%m/%Y",
)


def coerce_declared_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw readings using the ingestion rules, replacing unparseable values with defaults."""
    typed_df = coerce_types(
        read_table(spark, data_dir, "raw_readings"), RAW_READING_SCHEMA
    )
    return typed_df.toDF(
        "record_id", "id", "label", "score", "seen", "logged", "active"
    )


def coerce_custom_format_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw readings using ISO-8859-1 encoding and a month/day/year date format."""
    raw_df = read_table(spark, data_dir, "raw_readings")
    typed_df = coerce_types(
        raw_df, RAW_READING_SCHEMA, encoding="ISO-8859-1", time_format="%m/%d/%Y"
    )
    return typed_df.selectExpr("record_id", "label_bytes AS label", "seen_text AS seen")


def decode_mixed_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each label as UTF-8, falling back to each legacy code page if it is invalid."""
    decoded_variants = (
        decode_with_fallback(F.col("label_bytes"), encoding).withField(
            "fallback", F.lit(encoding)
        )
        for encoding in LEGACY_CODE_PAGES
    )
    raw_df = read_table(spark, data_dir, "raw_readings")
    return raw_df.select("record_id", F.inline(F.array(*decoded_variants))).selectExpr(
        "record_id", "fallback", "used_encoding", "text AS label", "discarded_bytes"
    )


def detect_file_time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each daily file's timestamps using the most common format in that file."""
    lines, registry = read_tables(spark, data_dir, "daily_lines", "schema_registry")
    file_key = ["bucket", "folder", "file_name"]
    return convert_by_detected_format(lines, registry, SENDER_TIME_FORMATS, file_key)


def coercion_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the original text of every unparseable value that is replaced with a default."""
    raw_df = read_table(spark, data_dir, "raw_readings")
    return find_conversion_warnings(raw_df, RAW_READING_SCHEMA, keep=["record_id"])


def conform_to_declared_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append birth-name counts to a typed table, rejecting bad rows instead of using defaults."""
    table = f"{create_scratch_dataset(spark, 'births')}.births"
    append_conformed(
        spark, register_table_view(spark, data_dir, "name_counts"), table, BIRTH_SCHEMA
    )
    return spark.table(table)


def load_name_counts_with_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load birth-name counts, converting years to dates and state codes to full names."""
    table = f"{create_scratch_dataset(spark, 'births')}.births"
    counts_view, states_view = (
        register_table_view(spark, data_dir, name)
        for name in ("name_counts", "state_names")
    )
    load_birth_counts(spark, counts_view, states_view, table)
    return spark.table(table)


def coercion_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in each landed column that would be replaced with defaults."""
    return columns.count_defaulted_values(*read_landed(spark, data_dir))


def profile_landed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed column: exact distinct count, maximum length and value range."""
    return columns.profile_columns(*read_landed(spark, data_dir))


def approx_distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each landed column's cardinality as a cheap way to identify candidate keys."""
    return columns.estimate_distinct_counts(*read_landed(spark, data_dir))


def approx_float_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles of each landed FLOAT column to catch implausible ranges early."""
    return columns.estimate_float_percentiles(*read_landed(spark, data_dir))
