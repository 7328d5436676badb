"""Captures are evaluated against URL lists as of their fetch date. All test data is synthetic."""

import random
from datetime import date, timedelta

from loadquay.llm.url_lists import ACTIONS, evaluate_captures, build_validity_intervals
from tests.support import assert_rows, make_dataframe, hours_after_start, physical_plan

CAPTURE_SCHEMA = "page_id bigint, url string, fetched_at timestamp"
ENTRY_SCHEMA = "list_name string, pattern string, action string, listed_on date"


def day(offset):
    return date(2024, 1, 1) + timedelta(offset)


ENTRY_LOG = [
    ("abuse", "bad.test", "block", day(1)),
    ("abuse", "BAD.test.", "block", day(1)),
    ("abuse", "bad.test", "delist", day(3)),
    ("abuse", "bad.test", "delist", day(5)),
    ("abuse", "bad.test", "block", day(5)),
    (None, "https://bad.test/docs/", "allow", day(2)),
    ("abuse", "2.1", "block", day(0)),
    ("abuse", "[::1]", "block", day(0)),
    ("abuse", None, "block", day(0)),
    ("abuse", "good.test", None, day(0)),
    ("abuse", "good.test", "warn", day(0)),
    ("abuse", "good.test", "block", None),
]


def test_builds_validity_intervals_from_entries(spark):
    assert_rows(
        build_validity_intervals(make_dataframe(spark, ENTRY_SCHEMA, ENTRY_LOG)).filter(
            "host LIKE '%.test'"
        ),
        [
            ("abuse", "bad.test", "", "block", day(1), day(3)),
            ("abuse", "bad.test", "", "block", day(5), None),
            (None, "bad.test", "docs", "allow", day(2), None),
        ],
    )


def test_verdicts_for_interval_boundaries_and_edge_case_urls(spark, any_size):
    cases = [
        ("http://bad.test", 23.9, "unlisted", 0),
        ("http://bad.test", 24, "blocked", 1),
        ("http://bad.test", 71.9, "blocked", 1),
        ("http://bad.test", 72, "unlisted", 0),
        (" HTTPS://me:pw@WWW.Bad.Test.:8080/?x=/docs", 999, "blocked", 1),
        ("http://bad.test/docs/a#top", 30, "blocked", 1),
        ("http://bad.test/docs/a#top", 50, "allowed", 2),
        ("http://bad.test/docs2", 50, "blocked", 1),
        ("http://notbad.test", 50, "unlisted", 0),
        ("http://bad.test@good.test/bad.test", 50, "unlisted", 0),
        ("http://192.0.2.1/", 50, "unlisted", 0),
        ("http://[::1]:80/", 50, "blocked", 1),
        (f"http://{'a.' * 20_000}bad.test{'/b' * 20_000}", 50, "blocked", 1),
        ("http://bad.test", None, "undated", 0),
        *[(url, 50, "invalid_url", 0) for url in (None, "", "http://", "not a url")],
        *[("bad.test/docs", 50, "allowed", 2)] * 3,
    ]
    rows = [
        (None, url, None if hour is None else hours_after_start(hour))
        for url, hour, *_ in cases
    ]
    captures_df = make_dataframe(spark, CAPTURE_SCHEMA, rows).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    actual_df = evaluate_captures(
        captures_df,
        make_dataframe(spark, ENTRY_SCHEMA, ENTRY_LOG).selectExpr("*", "3 AS path"),
    )
    expected = [(*row, *case[2:]) for row, case in zip(rows, cases)]
    assert_rows(actual_df.select(actual_df.columns[:5]), expected)
    assert not any(
        operator in physical_plan(actual_df)
        for operator in ("Python", "Arrow", "NestedLoop")
    )


def replay_log(entries, url, fetched_on):
    """Replay the log through the fetch date and return the verdict and active entry count."""
    state = {}
    precedence = ["delist", "allow", "block"].index
    for list_name, pattern, action, listed_on in sorted(
        entries, key=lambda entry: (entry[3], precedence(entry[2]))
    ):
        host, _, path = pattern.partition("/")
        url_host, _, url_path = url.partition("/")
        path_matches = not path or f"{url_path}/".startswith(f"{path}/")
        if (
            f".{url_host}".endswith(f".{host}")
            and path_matches
            and listed_on <= fetched_on
        ):
            state[list_name, pattern] = (len(host), len(path), action)
    active = [entry for entry in state.values() if entry[2] != "delist"]
    return f"{max(active)[2]}ed" if active else "unlisted", len(active)


def test_random_logs_match_reference_replay(spark, any_size):
    choice = random.Random(1).choice
    hosts = ["a.test", "x.a.test", "y.x.a.test", "b.test"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = [
        (
            choice("LM"),
            choice(hosts) + choice(paths),
            choice(ACTIONS),
            day(choice(range(20))),
        )
        for _ in range(80)
    ]
    rows = [
        (
            page_id,
            choice(hosts) + choice(paths),
            hours_after_start(choice(range(-24, 500))),
        )
        for page_id in range(400)
    ]
    actual_df = evaluate_captures(
        make_dataframe(spark, CAPTURE_SCHEMA, rows),
        make_dataframe(spark, ENTRY_SCHEMA, entries),
    )
    expected = [
        (page_id, *replay_log(entries, url, fetched_at.date()))
        for page_id, url, fetched_at in rows
    ]
    assert_rows(actual_df.select("page_id", "verdict", "n_active"), expected)


def test_percent_encoding_and_dot_segments_do_not_bypass_entries(spark):
    patterns = ("ok.test/a/bets", "ok.test/c++", "ok.test/caf%C3%A9", "ok.test/100%")
    entries = ENTRY_LOG + [("abuse", pattern, "block", day(0)) for pattern in patterns]
    verdicts = {
        "http://%62ad%2Etest/": "blocked",
        "http://bad.test/docs/../shop": "blocked",
        "http://bad.test/docs/%2e%2E/shop": "blocked",
        "http://bad.test/docs%2f..%2Fshop": "blocked",
        "http://bad.test/../../docs/.": "allowed",
        "http://ok.test/./a/x/y/../../%62ets/%zz": "blocked",
        f"http://ok.test{'/x' * 5_000}{'/..' * 5_000}/a/bets": "blocked",
        "http://ok.test/a/bets/..": "unlisted",
        "http://ok.test/c%2B+": "blocked",
        "http://ok.test/c%20%20": "unlisted",
        "http://ok.test/café": "blocked",
        "http://ok.test/100%25": "blocked",
    }
    captures_df = make_dataframe(
        spark, CAPTURE_SCHEMA, [(1, url, hours_after_start(50)) for url in verdicts]
    )
    actual_df = evaluate_captures(
        captures_df, make_dataframe(spark, ENTRY_SCHEMA, entries)
    )
    assert_rows(actual_df.select("url", "verdict"), list(verdicts.items()))


def test_empty_tables(spark):
    single_capture_df = make_dataframe(
        spark, CAPTURE_SCHEMA, [(1, "http://bad.test/a", hours_after_start(50))]
    )
    actual_df = evaluate_captures(
        single_capture_df, make_dataframe(spark, ENTRY_SCHEMA, [])
    )
    assert_rows(actual_df.select("verdict"), [("unlisted",)])
    assert_rows(
        evaluate_captures(
            make_dataframe(spark, CAPTURE_SCHEMA, []),
            make_dataframe(spark, ENTRY_SCHEMA, ENTRY_LOG),
        ),
        [],
    )
