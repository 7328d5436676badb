"""A small synthetic edge-case dataset that is far dirtier than real input data.

Files have missing headers, gaps in their line numbers and export times that change mid-file.
Names and values contain stray quotes, control characters and non-BMP Unicode characters, and the
schema registry has many kinds of invalid entries as well as conflicting column names.
"""

from __future__ import annotations

import json
import random
from datetime import timedelta

import pyarrow.parquet as pq

from loadquay.sources.tables import TABLE_SCHEMAS, table_path
from tests.support import make_arrow_table, hours_after_start

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
EMOJI = "\N{GRINNING FACE}"
NAMES = [
    *["Nobody"] * 8,
    *[
        "",
        " ",
        "NULL",
        "Ann",
        "ann",
        "Anne",
        "Nan",
        "Ann ",
        "A\tnn",
        "Bo, Jr.",
        'Bo "B" Ek',
    ],
    *[
        "Zo\N{LATIN SMALL LETTER E WITH DIAERESIS}",
        "ZOE\N{COMBINING DIAERESIS}",
        "Cy Om",
    ],
    *[
        "cy\N{NO-BREAK SPACE} om",
        EMOJI,
        f"Ann{EMOJI}",
        "\N{FULLWIDTH LATIN CAPITAL LETTER A}",
    ],
    *["#x", "back\\slash", f"{BOM}Ann", "\x01"],
]
TEXTS = [
    "",
    "",
    " ",
    "NULL",
    "cook",
    "Cook",
    "a, b",
    'say "hi"',
    "x" * 3000,
    EMOJI,
    "\\",
    "\x00",
]
INTEGERS = [
    "",
    " ",
    "7",
    "+7",
    "007",
    " -3\t",
    "1.0",
    "1e3",
    "0x1F",
    "1_0",
    "\x017",
    "8",
    "9",
]
INTEGERS += [str(2**63 - 1), str(2**63), str(-(2**63)), "\N{ARABIC-INDIC DIGIT ONE}"]
FLOATS = [
    "",
    "1.5",
    "7.",
    ".5",
    "-1.5E-3",
    "NaN",
    "-nan",
    "+Inf",
    "-infinity",
    "1e999",
    " 2 ",
]
FLOATS += ["1.5d", "2f", "0x1p3", ".", "1e", "e5"]
TIMES = [
    "",
    "2024-03-10 02:30:00",
    "2024-3-5",
    "2024-1-31 23:59:59 gmt",
    "2024-02-01 0:0:0 UTC",
]
TIMES += [
    "2024-02-30",
    "2024-01-01 24:00:00",
    "2024-01-01 00:00:60",
    "2024-01-01T06:07:08",
]
TIMES += [
    "0000-01-01",
    "0001-01-02",
    "1582-10-10",
    "1969-12-31 23:59:59",
    "9999-12-30",
    "3/4/2024",
]
TIMES += [
    "2024-01-01 UTC",
    " 2024-01-01",
    "2024-01-01 01:02:03 PST",
    "2024-01-01 1:2:3.5",
]
VALUES = {"INTEGER": INTEGERS, "FLOAT": FLOATS, "TIMESTAMP": TIMES, "DATETIME": TIMES}
DECIMALS = ["", "1", "-0.5", "+007.123456789", "9" * 29]
BAD_DECIMALS = ["9" * 30, "1.", ".5", "1.0123456789", " 1", "1e3"]
BYTES = [
    None,
    b"",
    b"plain",
    b"caf\xe9",
    b"caf\xc3\xa9",
    b"\xef\xbf\xbd\xff",
    b"\xed\xa0\x80!",
]
BYTES += [
    b"\xf0\x9f\x98",
    b"\xc0\xaf",
    b"\xe2\x82\xe2\x82\xac",
    b"a\n\x00\xf4\x90\x80\x80",
]

SCHEMAS = {
    "readings": {
        "id": "INTEGER",
        "label": "STRING",
        "score": "FLOAT",
        "seen": "TIMESTAMP",
    },
    "payments": {
        "payment_id": "INTEGER",
        "name": "STRING",
        "amount": "FLOAT",
        "paid": "TIMESTAMP",
        "memo": "STRING",
    },
    "Readings": {
        "id": "FLOAT",
        "ID": "DATETIME",
        "a.`b` 'c' \\": "BOOLEAN",
        "": "string",
    },
    "a.b": {"_rawtimestamp": "STRING"},
}
REVISED_SCHEMAS = {
    "readings": {
        "id": "FLOAT",
        "Label": "STRING",
        "seen": "TIMESTAMP",
        "score": "FLOAT",
    },
    "payments": {**SCHEMAS["payments"], "amount": "INTEGER"},
    "Readings": {
        "id": "FLOAT",
        "ID": "DATETIME",
        "a.`b` 'c' \\": "STRING",
        "": "string",
    },
    "a.b": {"first": "INTEGER", "_rawtimestamp": "STRING"},
    "twice": {"n": "INTEGER", "t": "BOOLEAN"},
}
INVALID_REGISTRY_ENTRIES = {
    "twice": '{"a": "STRING", "a": "FLOAT"}',
    "number": '{"a": 1}',
    "nothing": '{"a": null}',
    "nested": '{"a": {"b": "STRING"}}',
    "listed": '[{"a": "STRING"}]',
    "trailing": '{"a": "STRING"} x',
    "single": "{'a': 'STRING'}",
    "empty": "{}",
    "absent": None,
}


def write_tables(data_dir, tables):
    """Write the standard tables to a directory. Omitted tables are written empty."""
    for table, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(table, [])), table_path(data_dir, table)
        )
    return str(data_dir)


def generate_edge_case_tables(seed=0):
    """Generate rows for all standard tables, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice
    landing_rows = _generate_landing_lines(rng)
    tables = {
        f"{feed}_lines": _generate_feed_lines(
            rng, feed, [NAMES, [*TEXTS, *map(str, range(150))]]
        )
        for feed in ("email", "job", "phone", "address")
    }
    people = [
        (
            entry_id,
            choice([None, *NAMES[:-8]]),
            choice([None, "a\r\nb", *TEXTS]),
            choice([None, *TEXTS]),
            loaded_at,
        )
        for entry_id, loaded_at in enumerate(
            hours_after_start(rng.randrange(-2, 30)) for _ in range(150)
        )
    ]
    reading_choices = [
        INTEGERS,
        BYTES,
        FLOATS,
        TIMES,
        [*TIMES, "2024-01-01\n"],
        ["", "true"],
    ]
    readings = [
        (record_id, *(choice([None, *values]) for values in reading_choices))
        for record_id in range(200)
    ]
    name_count_choices = [
        ["KS", "ks", "", "ZZ", "AA"],
        ["F"],
        ["1923", "0000", "0001", "1923\n", *INTEGERS],
    ]
    name_count_choices += [NAMES, DECIMALS + BAD_DECIMALS, TEXTS]
    tables["email_lines"] += _generate_file_rows(
        rng, "known.csv", "name,email", ["Nobody,1", "", '"Ann"']
    )
    return {
        **tables,
        "staff_lines": _generate_feed_lines(rng, "staff", [DECIMALS, NAMES, TEXTS]),
        "landing_lines": landing_rows,
        "file_manifest": _generate_manifest(
            rng, sorted({row[0] for row in landing_rows})
        ),
        "schema_registry": [
            *((name, json.dumps(schema)) for name, schema in SCHEMAS.items()),
            ("idle", '{"a": "STRING"}'),
            *INVALID_REGISTRY_ENTRIES.items(),
        ],
        "revised_registry": [
            (name, json.dumps(schema)) for name, schema in REVISED_SCHEMAS.items()
        ],
        "revised_lines": _generate_landing_lines(random.Random(seed + 1)),
        "daily_lines": _generate_daily_lines(random.Random(seed + 2)),
        "people": [*people, *people[:10], *people[:1] * 40],
        "raw_readings": [*readings, *readings[:5]],
        "name_counts": [
            tuple(choice([None, *values]) for values in name_count_choices)
            for _ in range(200)
        ],
        "state_names": [
            ("KS", "b"),
            ("KS", "a"),
            ("KS", None),
            ("AA", None),
            (None, "none"),
        ],
    }


def _generate_line(rng, column_choices, corruption_rate):
    values = [rng.choice(choices) for choices in column_choices]
    if not corruption_rate:
        return ",".join(value.replace(",", "") for value in values)
    line = ",".join(
        (
            '"' + value.replace('"', '""') + '"'
            if "," in value or rng.random() < 0.2
            else value
        )
        for value in values
    )
    pos = rng.randrange(len(line) + 1)
    corrupted_lines = [
        "",
        line[:pos],
        line + ",",
        line.replace(",", "\t"),
        f'{line[:pos]}"{line[pos:]}',
    ]
    return rng.choice(corrupted_lines) if rng.random() < corruption_rate else line


def _generate_file_rows(rng, file_name, header, lines):
    """Add line numbers and timestamps, with random gaps, missing headers and timestamp drift."""
    step = rng.choice([1, 1, 3])
    has_header = rng.random() < 0.8
    has_drift = rng.random() < 0.3
    exported_at = hours_after_start(rng.choice([0, 5, 5, 23, 24]))
    delay = timedelta(seconds=rng.choice([86_400, 86_400.000001, -0.5]))
    rows = [(file_name, 1, header, exported_at, exported_at + delay)] * has_header
    line_no = 1
    for line in lines:
        line_no += rng.randint(1, step) * rng.choice([1] * 30 + [step**20])
        line_exported_at = exported_at + timedelta(
            microseconds=rng.randint(-1, 1) * has_drift
        )
        rows.append(
            (file_name, line_no, line, line_exported_at, line_exported_at + delay)
        )
    return rows


def _generate_feed_lines(rng, feed, column_choices):
    rows = _generate_file_rows(rng, f"{feed} only header.csv", "name,value", [])
    for i, file_name in enumerate(
        ["a.csv", "_b+%41:.csv.gz", "dir/\N{SNOWMAN} *.csv", "", "e", "f"]
    ):
        num_lines, corruption_rate = (40, 0.2) if i % 2 else (3, 0)
        rows += _generate_file_rows(
            rng,
            file_name,
            f"{BOM}name",
            [
                _generate_line(rng, column_choices, corruption_rate)
                for _ in range(num_lines)
            ],
        )
    return rng.sample(rows, len(rows))


def _generate_landing_lines(rng):
    rows = []
    unregistered_schemas = {
        name: {"n": "INTEGER", "t": "STRING"}
        for name in [*INVALID_REGISTRY_ENTRIES, ""]
    }
    for table, schema in {**SCHEMAS, **unregistered_schemas}.items():
        column_choices = [
            VALUES.get(dtype, NAMES if c == "name" else TEXTS)
            for c, dtype in schema.items()
        ]
        columns = list(schema)
        headers = [
            columns,
            columns[::-1],
            [c.upper() for c in columns],
            ["x", *columns[1:]],
            ["what"],
        ]
        for i in range(5 if table in SCHEMAS else 1):
            header = rng.choice(["", BOM]) + ",".join(headers[i])
            lines = [
                _generate_line(rng, column_choices, 0.2)
                for _ in range(25 if table in SCHEMAS else 2)
            ]
            if table in SCHEMAS:
                lines += [
                    ",".join(columns),
                    '"cut',
                    'in two"' + ",1" * (len(columns) - 1),
                ]
                lines += ["1," * (len(columns) - 1) + '"cut', 'in two"']
            rows += _generate_file_rows(rng, f"{table}_{i}.csv", header, lines)
            if i == 1:
                rows += _generate_file_rows(rng, f"{table}_resent.csv", header, lines)
                rows += _generate_file_rows(rng, f"{table}.csv", header, lines[::-1])
    rows += _generate_file_rows(rng, "readings_header", "id", [])
    return rng.sample(rows, len(rows))


def _generate_daily_lines(rng):
    samples_by_format = [
        ["05-mar-24 12:07 AM", "5-Dec-69 1:2 pm"],
        ["March 5, 2024"],
        ["2024/60", "2023/366"],
    ]
    samples_by_format += [
        ["2024-03-05T06:07:08.9"],
        ["3/4/2024"],
        ["13/4/2024", "3/4/2024"],
        [""],
    ]
    rows = []
    for i, time_samples in enumerate(samples_by_format):
        column_choices = [INTEGERS, TEXTS, FLOATS, TIMES * (i % 2) + time_samples * 20]
        file_rows = _generate_file_rows(
            rng,
            "readings.csv",
            "id",
            [_generate_line(rng, column_choices, 0.1) for _ in range(30)],
        )
        rows += [(f"store://{i % 2}", "a b/" * (i // 2), *row[:3]) for row in file_rows]
    return rows


def _generate_manifest(rng, landed_files):
    registered_files = [
        name for name in landed_files if name.startswith(tuple(SCHEMAS))
    ]
    runs = [
        rng.sample(registered_files, 8),
        rng.sample(registered_files, 12),
        rng.sample(landed_files, 15),
        ["idle_never.csv"],
    ]
    runs.append(["/absolute.csv", "dir.d/noext", "x.y_z", ""])
    locations = [
        ("store://in", None),
        ("store://in/", ""),
        ("", "a/"),
        ("s://b", "/c"),
        ("b", "d"),
    ]
    rows = [
        (run_id, name, hours_after_start(run_id), *locations[run_id])
        for run_id, file_names in enumerate(runs)
        for name in file_names
    ]
    return [*rows, *rows[:3]]
