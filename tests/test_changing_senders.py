"""Test the plans for schema, encoding and time format changes against a pure Python reference."""

import json
import re
from collections import defaultdict
from contextlib import suppress

import pytest

from loadquay.plans import landing, values
from tests.support import EPOCH, assert_rows, read_csv_line, parse_time, read_table_rows

pytestmark = pytest.mark.parametrize(
    "folder", ["data_dir", "odd_dir", "empty_dir"], indirect=True
)

STANDARD_FORMATS = ["%Y-%m-%d %H:%M:%S", "%Y-%m-%d"]
VALUE_COLUMNS = {"INTEGER": 1, "FLOAT": 2, "TIMESTAMP": 3, "DATETIME": 3}
DEFAULTS = ["", 0, 0.0, EPOCH]


@pytest.fixture
def folder(request):
    return request.getfixturevalue(request.param)


def read_registry_entries(data_dir, table):
    entries = {}
    for row in read_table_rows(data_dir, table):
        with suppress(TypeError, ValueError):
            pairs = json.loads(row["columns_json"], object_pairs_hook=tuple)
            if len(dict(pairs)) == len(pairs) > 0 and all(
                isinstance(v, str) for _, v in pairs
            ):
                entries[row["table_name"]] = dict(pairs)
    return entries


def classify_lines(data_dir, table, registry):
    """Yield each data line with its target table, fields, and ``loaded`` or a rejection reason."""
    for row in read_table_rows(data_dir, table):
        if row["line_no"] != 1:
            target_table = re.sub(r"\.[^./]*\Z", "", row["file_name"]).partition("_")[0]
            fields = read_csv_line(row["line"])
            status = (
                "loaded"
                if len(fields) == len(registry.get(target_table, ()))
                else "malformed"
            )
            yield row, target_table, fields, (
                status if target_table in registry else "unregistered"
            )


def read(text, dtype):
    """Parse a field, returning None for an unknown type or an empty or invalid non-string value."""
    if dtype in ("TIMESTAMP", "DATETIME"):
        return parse_time(text, ["%Y-%m-%d %H:%M:%S %Z", *STANDARD_FORMATS])
    if dtype in ("INTEGER", "FLOAT") and text.isascii() and "_" not in text:
        with suppress(ValueError):
            if dtype == "FLOAT" or -(2**63) <= int(text) < 2**63:
                return float(text) if dtype == "FLOAT" else int(text)
    return text if dtype == "STRING" else None


def test_schemas_evolve_across_registry_versions(spark, folder):
    schemas, loaded_records = defaultdict(dict), []
    for load_no, source, version in (
        (1, "landing", "schema"),
        (2, "revised", "revised"),
    ):
        registry = read_registry_entries(folder, f"{version}_registry")
        for row, table, fields, status in classify_lines(
            folder, f"{source}_lines", registry
        ):
            declared_columns = registry.get(table, {}).items()
            type_pairs = [
                (schemas[table].get(c, dtype), dtype) for c, dtype in declared_columns
            ]
            if status == "loaded" and all(
                old == new or (old, new) == ("INTEGER", "FLOAT")
                for old, new in type_pairs
            ):
                schemas[table] |= registry[table]
                record = {
                    c: read(text, dtype)
                    for (c, dtype), text in zip(declared_columns, fields)
                }
                loaded_records.append(
                    ((load_no, row["file_name"], row["line_no"]), table, record)
                )
    expected = []
    for record_key, table, record in loaded_records:
        for column, dtype in schemas[table].items():
            typed_values = [None] * 4
            type_index = VALUE_COLUMNS.get(dtype, 0)
            if column in record:
                value = (
                    DEFAULTS[type_index] if record[column] is None else record[column]
                )
                typed_values[type_index] = float(value) if dtype == "FLOAT" else value
            expected.append((*record_key, column, table, *typed_values))
    assert_rows(landing.evolve_target_schemas(spark, folder), expected)


def test_replay_reports_outcome_for_every_quarantined_line(spark, folder):
    original_registry, revised_registry = (
        read_registry_entries(folder, f"{version}_registry")
        for version in ("schema", "revised")
    )
    classifications = (
        classify_lines(folder, "landing_lines", registry)
        for registry in (original_registry, revised_registry)
    )
    expected = []
    for (row, table, fields, reason), (*_, outcome) in zip(*classifications):
        load_result = [None, None]
        if outcome == "loaded":
            cells = zip(fields, revised_registry[table].values())
            load_result = [
                fields,
                sum(text != "" and read(text, dtype) is None for text, dtype in cells),
            ]
        if reason != "loaded":
            expected.append(
                (row["file_name"], row["line_no"], table, reason, outcome, *load_result)
            )
    assert_rows(landing.replay_quarantined_lines(spark, folder), expected)


def test_detects_most_common_time_format_per_file(spark, folder):
    registry = read_registry_entries(folder, "schema_registry")
    time_columns = defaultdict(dict)
    for row, table, fields, status in classify_lines(folder, "daily_lines", registry):
        for (column, dtype), text in (
            zip(registry[table].items(), fields) if status == "loaded" else ()
        ):
            if dtype in ("TIMESTAMP", "DATETIME"):
                file_key = row["bucket"], row["folder"], row["file_name"]
                time_columns[(*file_key, column)][row["line_no"]] = text
    expected = []
    for (*file_key, column), text_by_line in time_columns.items():
        match_counts = {
            candidate: sum(
                parse_time(text, [candidate]) is not None
                for text in text_by_line.values()
            )
            for candidate in values.SENDER_TIME_FORMATS
        }
        best_format = max(match_counts, key=match_counts.get)
        for line_no, text in text_by_line.items():
            parsed = parse_time(text, [best_format, *STANDARD_FORMATS])
            expected.append(
                (
                    *file_key,
                    line_no,
                    column,
                    best_format,
                    parsed or EPOCH,
                    parsed is None,
                )
            )
    assert_rows(values.detect_file_time_formats(spark, folder), expected)


def test_label_decoding_falls_back_to_each_code_page(spark, folder):
    expected = []
    for row in read_table_rows(folder, "raw_readings"):
        raw = row["label_bytes"] or b""
        for fallback in values.LEGACY_CODE_PAGES:
            encoding = (
                "UTF-8" if raw.decode(errors="ignore").encode() == raw else fallback
            )
            label = raw.decode(encoding, "ignore")
            discarded_bytes = len(raw) - len(label.encode(encoding))
            expected.append(
                (row["record_id"], fallback, encoding, label, discarded_bytes)
            )
    assert_rows(values.decode_mixed_encodings(spark, folder), expected)
