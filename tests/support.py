"""Helpers for building small test inputs and comparing results regardless of row order."""

from __future__ import annotations

import csv
import math
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime, timedelta, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from loadquay.plans.statements import with_shared_relations
from loadquay.sources.lines import LINE_SCHEMA
from loadquay.sources.tables import TABLE_SCHEMAS, table_path

START = datetime(2024, 1, 1, tzinfo=timezone.utc)
EPOCH = datetime(1970, 1, 1)


def hours_after_start(hours):
    return START + timedelta(hours=hours)


def make_arrow_table(schema, rows):
    schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def make_dataframe(spark, schema, rows):
    """Build a DataFrame of known size from tuples."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def make_file_rows(file_name, lines, exported=0, arrived=None):
    """Return the line table rows for a file. A None entry leaves a gap in the line numbers."""
    timestamps = hours_after_start(exported), hours_after_start(
        exported if arrived is None else arrived
    )
    return [
        (file_name, line_no, line, *timestamps)
        for line_no, line in enumerate(lines, 1)
        if line is not None
    ]


def make_line_table(spark, *files):
    return make_dataframe(spark, LINE_SCHEMA, [row for rows in files for row in rows])


def make_registry(spark, entries):
    return make_dataframe(spark, TABLE_SCHEMAS["schema_registry"], entries.items())


def write_files(directory, files):
    """Write files from a name-to-content mapping and return the directory path."""
    for name, content in files.items():
        path = directory / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
    return str(directory)


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def plain(value):
    """Normalize a value for hashing and comparison: timestamps are naive UTC, NaN equals itself."""
    if isinstance(value, datetime) and value.tzinfo:
        return (value - value.utcoffset()).replace(tzinfo=None)
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    return value


def collect_rows(df):
    return [plain(row) for row in df.toArrow().to_pylist()]


def assert_rows(df, expected):
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(map(plain, expected))
    assert (
        actual_counts == expected_counts
    ), f"extra {list(actual_counts - expected_counts)[:3]}, absent {list(expected_counts - actual_counts)[:3]}"


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition, with AQE off to prevent coalescing."""
    with settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = Counter(collect_rows(df.selectExpr("spark_partition_id()")))
    return max(partition_sizes.values()) / partition_sizes.total()


def read_csv_line(line):
    return next(csv.reader([line]), [])


def parse_time(text, formats):
    """Parse a timestamp to whole seconds using the first matching format, or return None.

    Unlike ``strptime``, this requires whitespace and a literal T to match exactly, and rejects
    day 366 in non-leap years.
    """
    for time_format in formats:
        literals = " \tT" if "T" in time_format else " \t"
        if text.isascii() and all(
            text.count(c) == time_format.count(c) for c in literals
        ):
            with suppress(ValueError):
                parsed = datetime.strptime(text, time_format).replace(microsecond=0)
                if not (
                    time_format.endswith("%j")
                    and text.endswith("366")
                    and parsed.month == 1
                ):
                    return parsed
    return None


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def read_feed_pairs(data_dir, table):
    """Return ``(name, value)`` pairs from a feed's well-formed lines, parsed with ``csv``."""
    lines = (
        row["line"] for row in read_table_rows(data_dir, table) if row["line_no"] != 1
    )
    return [tuple(fields) for fields in map(read_csv_line, lines) if len(fields) == 2]


def run_select(data_dir, query):
    """Run a SELECT that may reference the relations shared by the plans' SQL statements."""
    return [
        plain(row)
        for row in run_sql(data_dir, with_shared_relations(query)).to_pylist()
    ]


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.execute(f"CREATE VIEW {table} AS FROM '{table_path(data_dir, table)}'")
        return pa.table(conn.sql(sql))


def assert_matches_sql(df, data_dir, sql):
    """Assert that a DataFrame equals the DuckDB result, with a tolerance for sums of doubles."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.column_names == expected.column_names
    sum_columns = [name for name in actual.column_names if name == "total_amount"]
    exact_rows = [
        list(map(plain, table.drop_columns(sum_columns).to_pylist()))
        for table in (actual, expected)
    ]
    actual_counts, expected_counts = map(Counter, exact_rows)
    assert (
        list(actual_counts - expected_counts)[:3],
        list(expected_counts - actual_counts)[:3],
    ) == ([], [])
    for name in sum_columns:
        expected_sums = dict(zip(exact_rows[1], expected[name].to_pylist()))
        for key, total in zip(exact_rows[0], actual[name].to_pylist()):
            assert math.isclose(total, expected_sums[key], rel_tol=1e-9, abs_tol=1e-9)
