"""Tests for reading text files as numbered lines and parsing declared schemas."""

import gzip
import os
from datetime import datetime

import pytest

from loadquay.errors import SchemaMismatchError, UnreadableInputError
from loadquay.schema import Field, parse_schema
from loadquay.scratch import materialize
from loadquay.sources.lines import numbered_lines, scan_files, scan_lines
from loadquay.sources.registry import parse_registry
from loadquay.storage import resolve_existing_paths
from tests.odd_tables import INVALID_REGISTRY_ENTRIES
from tests.support import (
    assert_rows,
    physical_plan,
    make_registry,
    collect_rows,
    settings,
    write_files,
)

TEXT_LINE_COLUMNS = ("file_name", "line_no", "line")


def read_text_files(spark, path, encoding="utf-8", **options):
    with numbered_lines(spark, path, encoding=encoding, **options) as lines_df:
        return materialize(lines_df)


def test_every_physical_line_is_preserved_and_numbered(spark, tmp_path):
    files = {
        "a.csv": "\r\nx\r\n\r\n \r\nlast",
        "sub dir/b+%20.csv": "h\n\x01,#\n",
        "packed.csv.gz": gzip.compress(b"h\nz\n"),
        "empty.csv": "",
    }
    lines_df = read_text_files(spark, write_files(tmp_path / "hand over%", files))
    assert_rows(
        lines_df.select(*TEXT_LINE_COLUMNS),
        [
            *(
                ("a.csv", line_no, line)
                for line_no, line in enumerate(["", "x", "", " ", "last"], 1)
            ),
            ("sub dir/b+%20.csv", 1, "h"),
            ("sub dir/b+%20.csv", 2, "\x01,#"),
            ("packed.csv.gz", 1, "h"),
            ("packed.csv.gz", 2, "z"),
        ],
    )


def test_large_file_is_split_across_tasks_without_shuffle(spark, tmp_path):
    content = [
        f"{line_no}," + "x" * (3_000 if line_no % 50 == 1 else line_no % 7)
        for line_no in range(1, 501)
    ]
    input_dir = write_files(tmp_path, {"big.csv": "\n".join(content)})
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines_df = read_text_files(spark, f"{input_dir}/big.csv").select(
            *TEXT_LINE_COLUMNS
        )
        assert_rows(
            lines_df,
            [("big.csv", line_no, line) for line_no, line in enumerate(content, 1)],
        )
        headerless_df = read_text_files(spark, input_dir, headerless=True).select(
            "line_no", "line"
        )
        assert_rows(headerless_df, enumerate(content, 2))
        scanned_df = scan_lines(spark, input_dir)
        assert [
            line
            for _, line in sorted(collect_rows(scanned_df.select("line_no", "line")))
        ] == content
        assert scanned_df.selectExpr("spark_partition_id()").distinct().count() > 10
        assert "Exchange" not in physical_plan(scanned_df)
        assert physical_plan(scanned_df).count("FileScan") == 1


def test_mixed_file_sizes_respect_max_partition_bytes(spark, tmp_path):
    files = {f"large_{i}.csv": f"{'x' * 999}\n" * 3_000 for i in range(6)}
    files |= {f"small_{i}.csv": "x\n" for i in range(100)}
    input_dir = write_files(tmp_path, files)
    max_partition_bytes = 4 << 20
    with settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(max_partition_bytes)}
    ):
        sizes_df = scan_lines(spark, input_dir).selectExpr(
            "spark_partition_id() task", "length(line) n"
        )
        assert (
            max(size for _, size in collect_rows(sizes_df.groupBy("task").sum("n")))
            <= max_partition_bytes
        )
        expected = [
            (name, i + 1)
            for name, text in files.items()
            for i in range(text.count("\n"))
        ]
        assert_rows(
            read_text_files(spark, input_dir).select("file_name", "line_no"), expected
        )


def test_line_numbers_are_stable_when_split_size_changes(spark, tmp_path):
    original_conf = spark.conf.getAll
    lines_df = scan_lines(spark, write_files(tmp_path, {"a.csv": "line\n" * 500}))
    assert spark.conf.getAll == original_conf
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        assert_rows(
            lines_df.select("line_no"), [(line_no,) for line_no in range(1, 501)]
        )


def test_numbered_lines_snapshots_file_contents(spark, tmp_path):
    with numbered_lines(spark, write_files(tmp_path, {"a.csv": "abc\n"})) as lines_df:
        write_files(tmp_path, {"a.csv": "a\nb\n"})
        assert_rows(lines_df.select(*TEXT_LINE_COLUMNS), [("a.csv", 1, "abc")])


def test_sharded_export_is_read_as_single_file(spark, tmp_path):
    export_path = "exported_at=2024-01-02T03%3A04%3A05Z/a.csv"
    parts = {
        f"{export_path}/part=10": "c\n",
        f"{export_path}/part=9": "b\n",
        f"{export_path}/part=0": "h\na\n",
    }
    assert_rows(
        read_text_files(spark, write_files(tmp_path, parts)).select(
            *TEXT_LINE_COLUMNS, "exported_at"
        ),
        [
            (export_path, line_no, line, datetime(2024, 1, 2, 3, 4, 5))
            for line_no, line in enumerate("habc", 1)
        ],
    )


@pytest.mark.parametrize(
    "name", ["_jobs.csv", ".jobs.csv", "_old/jobs.csv", "_metadata.csv"]
)
def test_rejects_hidden_files_that_spark_would_skip(spark, tmp_path, name):
    input_dir = write_files(
        tmp_path, {"a.csv": "x\n", "_SUCCESS": "{}", "_temporary/0/b.csv": "y\n"}
    )
    assert scan_lines(spark, input_dir).count() == 1
    write_files(tmp_path, {name: "z\n"})
    with pytest.raises(UnreadableInputError, match=name):
        scan_lines(spark, input_dir)


def test_globs_modification_times_and_encodings(spark, tmp_path):
    # The invalid UTF-8 byte is synthetic test data.
    input_dir = write_files(tmp_path, {"a.csv": b"caf\xe9\n", "skipped.txt": "x\n"})
    os.utime(tmp_path / "a.csv", (0, 86_400))
    utf8_df = read_text_files(spark, f"{input_dir}/*.csv").select(
        *TEXT_LINE_COLUMNS, "exported_at"
    )
    assert_rows(utf8_df, [("a.csv", 1, "caf", datetime(1970, 1, 2))])
    latin1_df = read_text_files(spark, f"{input_dir}/*.csv", "latin-1").select("line")
    assert_rows(latin1_df, [("caf\N{LATIN SMALL LETTER E WITH ACUTE}",)])


def test_files_without_matching_prefix_are_not_opened(spark, tmp_path):
    # The gzip file is deliberately corrupt; opening it would fail the read.
    files = {
        "meter.v2_1.csv": "x\n",
        "meter.v3_1.csv": "y\n",
        "other.csv.gz": "not gzip",
    }
    lines_df = read_text_files(
        spark, write_files(tmp_path, files), name_prefixes=["meter.v2"]
    )
    assert_rows(lines_df.select(*TEXT_LINE_COLUMNS), [("meter.v2_1.csv", 1, "x")])


def test_file_lists_are_deduplicated_and_allow_missing_paths(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a[1].csv": "x\n", "a1.csv": "unlisted\n"})
    source, missing = resolve_existing_paths(
        spark, [f"{input_dir}/a[1].csv", f"{input_dir}/never.csv"]
    )
    assert (source, missing) == (f"file:{input_dir}/a[1].csv", None)
    lines_df = scan_files(spark, [source, source]).select(*TEXT_LINE_COLUMNS, "source")
    assert_rows(lines_df, [("a[1].csv", 1, "x", source)])
    assert_rows(scan_files(spark, []), [])


def test_parse_registry_keeps_only_valid_entries(spark):
    valid_schema = '\n{"z": "INTEGER",\t"a \\"b\\"": "odd", "Z": ""} '
    registry_df = make_registry(
        spark, {"sound": valid_schema, "cut": '{"a": ', **INVALID_REGISTRY_ENTRIES}
    )
    expected = [("sound", ["z", 'a "b"', "Z"], ["INTEGER", "odd", ""])]
    assert_rows(parse_registry(registry_df), expected)


def test_parse_schema_supports_inline_and_json_formats():
    assert parse_schema("ID:NUMERIC, name") == (
        Field("ID", "NUMERIC"),
        Field("name", "STRING"),
    )
    json_schema = (
        '[{"name": "a", "type": "DATE", "mode": "REQUIRED", "description": "When"}]'
    )
    assert parse_schema(json_schema) == (
        Field("a", "DATE", required=True, description="When"),
    )
    with pytest.raises(SchemaMismatchError, match="REPEATED"):
        parse_schema('[{"name": "a", "type": "DATE", "mode": "REPEATED"}]')
