"""Tests for parsing lines into typed records. Malformed lines and invalid values are synthetic."""

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from loadquay.errors import SchemaMismatchError
from loadquay.operators.coercion import (
    coerce_types,
    find_conversion_warnings,
    stamp_load_time,
)
from loadquay.operators.conform import conform_to_schema
from loadquay.operators.parsing import Dialect, parse_csv_records, split_records
from loadquay.operators.projection import audit_rows, join_text_columns
from loadquay.schema import Field, parse_schema
from tests.support import (
    EPOCH,
    START,
    assert_rows,
    make_file_rows,
    make_dataframe,
    make_line_table,
    physical_plan,
    collect_rows,
)


@pytest.fixture
def ragged(spark):
    return make_line_table(
        spark, make_file_rows("f", ["k,v", "a,b", "a,", "a", "a,b,c", 'a,"b, c"', ""])
    )


@pytest.mark.parametrize(
    ("dialect", "cut"), [(Dialect.PLAIN, "b"), (Dialect.VERBATIM, '"b')]
)
def test_split_records_keeps_every_data_line(ragged, dialect, cut):
    records_df = split_records(ragged, ["k", "v"], dialect).select("k", "v")
    assert_rows(
        records_df,
        [("a", "b"), ("a", ""), ("a", None), ("a", "b"), ("a", cut), ("", None)],
    )


def test_strict_split_raises_even_if_no_column_is_read(ragged):
    with pytest.raises(Exception, match="expected 2 fields"):
        split_records(ragged, ["k", "v"], Dialect.VERBATIM, strict=True).count()


def test_parse_csv_records_drops_malformed_lines_and_parses_once(ragged):
    records_df = parse_csv_records(ragged, ["k", "v"]).select("k", "v")
    assert_rows(records_df, [("a", "b"), ("a", ""), ("a", "b, c")])
    assert physical_plan(records_df.filter("k != v")).count("regexp_replace") == 1


def test_coercion_fills_defaults_and_warns_only_on_unconvertible_values(spark):
    schema = parse_schema(
        "n:INTEGER,x:FLOAT,at:TIMESTAMP,clock:DATETIME,a.b:STRING,flag:BOOLEAN"
    )
    raw_df = make_dataframe(
        spark,
        "id int, n string, x string, at string, clock string, `a.b` string, flag string",
        [
            (1, "+3", ".5", "2024-3-5", "2024-3-5 6:7:8", " x ", ""),
            (2, "", None, "", None, None, None),
            (3, "1.5", "1.5d", " ", "2024-03-05T06:07:08", "", "true"),
        ],
    )
    assert_rows(
        coerce_types(raw_df, schema),
        [
            (1, 3, 0.5, datetime(2024, 3, 5), datetime(2024, 3, 5, 6, 7, 8), " x ", ""),
            (2, 0, 0.0, EPOCH, EPOCH, "", ""),
            (3, 0, 0.0, EPOCH, EPOCH, "", ""),
        ],
    )
    assert_rows(
        find_conversion_warnings(raw_df, schema, ["id"]).select(
            "id", "column_name", "reason"
        ),
        [
            *((3, name, "invalid") for name in ("n", "x", "at", "clock")),
            (3, "flag", "unknown_type"),
        ],
    )


def test_load_time_defaults_to_now_in_whole_seconds(spark):
    ((_, loaded_at),) = collect_rows(stamp_load_time(spark.range(1)))
    assert loaded_at.microsecond == 0
    assert abs(datetime.now(timezone.utc).replace(tzinfo=None) - loaded_at) < timedelta(
        minutes=5
    )


def test_conform_resolves_columns_by_name_and_rejects_invalid_rows(spark):
    schema = [
        Field("name", required=True),
        Field("id", "NUMERIC"),
        Field("born", "DATE"),
    ]
    rows = [("1.5", "a"), ("", ""), ("x", "c"), ("2", None)]
    valid_df, rejects_df = conform_to_schema(
        make_dataframe(spark, "id string, name string", rows), schema
    )
    assert valid_df.dtypes == [
        ("name", "string"),
        ("id", "decimal(38,9)"),
        ("born", "date"),
    ]
    assert_rows(valid_df, [("a", Decimal("1.5"), None), ("", None, None)])
    assert_rows(
        rejects_df,
        [("x", "c", "id is not a valid NUMERIC"), ("2", None, "name is required")],
    )


@pytest.mark.parametrize("schema", ["other:STRING", "id:BOOLEAN"])
def test_conform_rejects_undeclared_columns_and_unknown_types(spark, schema):
    with pytest.raises(SchemaMismatchError):
        conform_to_schema(make_dataframe(spark, "id string", []), parse_schema(schema))


def test_join_text_columns_concatenates_only_string_columns(spark):
    df = make_dataframe(
        spark, "a string, n int, b string", [("1", 2, None), (None, 3, "x,y")]
    )
    assert_rows(join_text_columns(df), [("1,",), (",x,y",)])


def test_audit_rows_preserves_all_values(spark):
    df = make_dataframe(
        spark, "job string, at timestamp", [(None, START + timedelta(microseconds=1))]
    )
    ((contents, record_type, inspected_value),) = collect_rows(audit_rows(df, "job"))
    assert json.loads(contents) == {"job": None, "at": "2024-01-01T00:00:00.000001Z"}
    assert (record_type, inspected_value) == ("job string, at timestamp", None)
    with pytest.raises(SchemaMismatchError, match="country"):
        audit_rows(df, "country")
