"""Test column expressions against Python's standard parsers. All malformed input is synthetic."""

import csv
import io
import itertools
import posixpath
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from loadquay.functions import delimited, notation, paths, text, times
from tests.support import (
    make_dataframe,
    read_csv_line,
    parse_time,
    collect_rows,
    settings,
)

INF, NAN = float("inf"), "NaN"
ALL_SHORT_LINES = [
    "".join(chars)
    for length in range(9)
    for chars in itertools.product('a,"', repeat=length)
]


def evaluate(spark, column_fn, values, dtype="string"):
    df = make_dataframe(
        spark, f"value {dtype}", [(value,) for value in values]
    ).repartition(2)
    return dict(
        collect_rows(df.select("value", column_fn(F.col("value")).alias("result")))
    )


def test_csv_fields_match_python_on_all_short_lines(spark):
    lines = [
        *ALL_SHORT_LINES,
        " ",
        ' "a,b"',
        "\\,#",
        '"a\\",b',
        "NULL",
        "a\N{LINE SEPARATOR},$1",
    ]
    expected = {line: tuple(read_csv_line(line)) for line in lines}
    assert evaluate(spark, delimited.csv_fields, lines) == expected


def test_unclosed_quote_detection_matches_python(spark):
    expected = {line: read_csv_line(line + ",x")[-1] != "x" for line in ALL_SHORT_LINES}
    assert evaluate(spark, delimited.ends_inside_quotes, ALL_SHORT_LINES) == expected


def test_very_long_lines_are_parsed_without_truncation(spark):
    many_quotes_line = '"' + '""x' * 100_000
    many_fields_line = '"a",' * 100_000
    assert evaluate(
        spark, delimited.csv_fields, [many_quotes_line, many_fields_line]
    ) == {
        many_quotes_line: ('"x' * 100_000,),
        many_fields_line: ("a",) * 100_000 + ("",),
    }
    has_unclosed_quote = evaluate(
        spark, delimited.ends_inside_quotes, [many_quotes_line, many_fields_line]
    )
    assert has_unclosed_quote == {many_quotes_line: True, many_fields_line: False}


def test_csv_record_quoting_matches_python(spark):
    def format_with_csv_writer(value):
        buffer = io.StringIO()
        csv.writer(buffer).writerow([value, value])
        return buffer.getvalue().removesuffix("\r\n")

    values = [None, "", " a ", "a,b", 'a"b', "a\nb", "a\rb", "a\\b"]
    records = evaluate(
        spark, lambda value: delimited.format_csv_record([value, value]), values
    )
    assert records == {value: format_with_csv_writer(value) for value in values}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "valid", "invalid"),
    [
        (
            notation.to_integer,
            {
                "+7": 7,
                "007": 7,
                " -3\t\n": -3,
                str(-(2**63)): -(2**63),
                "0" * 30 + "1": 1,
            },
            [
                "1.0",
                "1e3",
                "0x1F",
                "1_000",
                "- 1",
                "\x011",
                str(2**63),
                "\N{FULLWIDTH DIGIT ONE}",
            ],
        ),
        (
            notation.to_float,
            {
                "7.": 7.0,
                ".5": 0.5,
                " 1.5E-3 ": 0.0015,
                "1e999": INF,
                "-Inf": -INF,
                "+nAn": NAN,
            },
            ["1.5d", "2f", "0x1p3", ".", "1e", "1,5", "infinit"],
        ),
        (
            notation.to_decimal,
            {"+1.000000001": Decimal("1.000000001"), "9" * 29: Decimal("9" * 29)},
            ["9" * 30, "1.", ".5", "1.0000000001", " 1", "1\n", "1e3"],
        ),
        (
            notation.to_timestamp,
            {
                "2024-3-10 2:30:0 gmt": datetime(2024, 3, 10, 2, 30),
                "2024-02-29": datetime(2024, 2, 29),
                "1582-10-10 23:59:59": datetime(1582, 10, 10, 23, 59, 59),
            },
            [
                "2023-02-29",
                "0000-01-01",
                "2024-01-01 UTC",
                "2024-01-01 24:00:00",
                "24-01-01",
            ],
        ),
        (
            notation.to_datetime,
            {
                "0001-1-1": datetime(1, 1, 1),
                "2024-01-01 1:2:3 UTC": datetime(2024, 1, 1, 1, 2, 3),
            },
            [
                "2024-01-01T01:02:03",
                "2024-01-01 1:2:3.4",
                "2024-01-01 1:2:3 PST",
                "2024-01-01\n",
            ],
        ),
        (
            notation.to_date,
            {"2024-3-5": date(2024, 3, 5)},
            ["2024", "2024-03-05 00:00:00"],
        ),
        (
            notation.year_start,
            {"1923": date(1923, 1, 1)},
            ["0000", "923", "1923 ", "+1923"],
        ),
    ],
)
def test_parsers_convert_valid_input_and_return_null_otherwise(
    spark, ansi, reader, valid, invalid
):
    expected = {**valid, **dict.fromkeys([None, "", " ", *invalid])}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(spark, reader, expected) == expected


def test_custom_time_format_overrides_only_first_default(spark):
    expected = {
        "5.3.2024 (6h07)": datetime(2024, 3, 5, 6, 7),
        "2024-03-05 06:07:08": datetime(2024, 3, 5, 6, 7, 8),
        "2024-03-05": datetime(2024, 3, 5),
        "2024-03-05 06:07:08 UTC": None,
        "5x3x2024 (6h07)": None,
        "31.2.2024 (6h07)": None,
    }
    actual = evaluate(
        spark, lambda value: notation.to_timestamp(value, "%d.%m.%Y (%Hh%M)"), expected
    )
    assert actual == expected
    with pytest.raises(ValueError, match="%U"):
        notation.to_timestamp(F.col("value"), "%Y-%U")


@pytest.mark.parametrize(
    "time_format",
    [
        "%d-%b-%y %I:%M %p",
        "%B %d, %Y",
        "%Y-%m-%d_%H:%M:%S.%f",
        "%Y/%j",
        "%Y%m%d%H%M%%",
        "%y %I",
    ],
)
def test_time_format_parsing_matches_python(spark, time_format):
    rng = random.Random(0)
    samples = [
        "2023/366",
        "2024/366",
        "9999/366",
        "29-feb-00 12:00 am",
        "May 1, 0000",
        "69 12",
        "",
    ]
    for _ in range(1_000):
        timestamp = datetime(1950, 1, 1) + timedelta(days=rng.uniform(0, 50_000))
        formatted = rng.choice([str, str.lower, str.upper])(
            timestamp.strftime(time_format)
        )
        pos = rng.choice([i for i, char in enumerate(formatted) if char.isalnum()])
        samples += [
            formatted,
            formatted[:pos] + rng.choice(["", "0", "3", "x"]) + formatted[pos + 1 :],
        ]
    expected = {sample: parse_time(sample, [time_format]) for sample in samples}
    actual = evaluate(
        spark,
        lambda value: notation.parse_formatted_datetime(value, time_format),
        expected,
    )
    assert actual == expected


@pytest.mark.parametrize(
    "encoding",
    ["utf-8", "ISO-8859-1", "ascii", "cp1252", "ISO-8859-15", "cp1251", "shift_jis"],
)
def test_decoding_discards_the_same_bytes_as_python(spark, encoding):
    rng = random.Random(0)
    alphabet = (
        b"a\n\x00\x80\x8f\x90\x9f\xa0\xbd\xbf\xc0\xc2\xe0\xe2\xed\xef\xf0\xf4\xf5\xff"
    )
    values = [bytes(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(5_000)]
    values.append("\N{REPLACEMENT CHARACTER}".encode() + b"\xff")
    decoded = evaluate(
        spark, lambda raw: text.decode_text(raw, encoding), values, "binary"
    )
    assert decoded == {raw: raw.decode(encoding, "ignore") for raw in values}


def test_name_normalization(spark):
    raw_name = " ZOE\N{COMBINING DIAERESIS} \t\N{NO-BREAK SPACE}Ek, Jr. "
    normalized_name = "zo\N{LATIN SMALL LETTER E WITH DIAERESIS} ek, jr."
    expected = {raw_name: normalized_name, " ": "", None: None}
    assert evaluate(spark, text.normal_form, expected) == expected
    assert evaluate(spark, text.skeleton, [raw_name]) == {raw_name: "zoeekjr"}
    assert evaluate(spark, text.normal_form, [None]) == {None: None}


def test_routes_file_names_to_target_tables(spark):
    expected = {
        "orders_2024_01.csv": "orders",
        "line_item.csv": "line",
        "a.b.csv": "a.b",
        "a.b_c.csv": "a.b",
        "a.b_c": "a",
        "a.d/noext": "a.d/noext",
        "Noext": "Noext",
        "_x.csv": "",
    }
    assert evaluate(spark, paths.routed_table, expected) == expected


def test_join_path_matches_posixpath(spark):
    segments = list(itertools.product([None, "", "a", "a/", "/b", "s://c"], repeat=3))
    df = make_dataframe(spark, "a string, b string, c string", segments)
    paths_df = df.select(paths.join_path(*map(F.col, "abc")))
    assert collect_rows(paths_df) == [
        (posixpath.join("", *filter(None, row)),) for row in segments
    ]


def test_to_utc_date_handles_timestamps_before_and_after_epoch(spark):
    expected = {
        -1: date(1969, 12, 31),
        0: date(1970, 1, 1),
        86_399_999_999: date(1970, 1, 1),
    }
    actual = evaluate(
        spark,
        lambda micros: times.to_utc_date(F.timestamp_micros(micros)),
        expected,
        "long",
    )
    assert actual == expected
