"""Read the standard tables of a data folder, each a file or folder named ``<table>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadquay.names import generate_unique_name
from loadquay.schema import parse_schema
from loadquay.sources.lines import LINE_SCHEMA

PEOPLE_SCHEMA = (
    "entry_id bigint, name string, job string, email string, loaded_at timestamp"
)
# Sort order for ``people`` entries, from earliest to latest load.
ENTRY_ORDER = ("loaded_at", "entry_id")

# Schemas of the landed files that some jobs read without a registry lookup.
READING_SCHEMA = parse_schema("id:INTEGER,label:STRING,score:FLOAT,seen:TIMESTAMP")
PAYMENT_SCHEMA = parse_schema(
    "payment_id:INTEGER,name:STRING,amount:FLOAT,paid:TIMESTAMP,memo:STRING"
)

# Explicit schemas avoid a schema inference job on every read.
TABLE_SCHEMAS = {
    "landing_lines": LINE_SCHEMA,
    "email_lines": LINE_SCHEMA,
    "job_lines": LINE_SCHEMA,
    "phone_lines": LINE_SCHEMA,
    "address_lines": LINE_SCHEMA,
    "staff_lines": LINE_SCHEMA,
    "file_manifest": (
        "run_id bigint, file_name string, started_at timestamp, input_bucket string, "
        "input_path string"
    ),
    "schema_registry": "table_name string, columns_json string",
    "revised_registry": "table_name string, columns_json string",
    "revised_lines": LINE_SCHEMA,
    "daily_lines": "bucket string, folder string, file_name string, line_no bigint, line string",
    "people": PEOPLE_SCHEMA,
    "raw_readings": (
        "record_id bigint, id_text string, label_bytes binary, score_text string, "
        "seen_text string, logged_text string, active_text string"
    ),
    "name_counts": (
        "state string, gender string, year string, name string, number string, created_date string"
    ),
    "state_names": "state string, state_name string",
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a standard table in a data folder."""
    return f"{str(data_dir).rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several standard tables, in the order given."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_landed(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the landed lines and their schema registry."""
    return read_tables(spark, data_dir, "landing_lines", "schema_registry")


def register_table_view(spark: SparkSession, data_dir: str, table: str) -> str:
    """Register a standard table as a temporary view and return the view name."""
    view = generate_unique_name(table)
    read_table(spark, data_dir, table).createTempView(view)
    return view
