"""The indexed scan matches a full scan of every text with every rule. All secrets are synthetic."""

import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadquay.llm.plans import scan_documents_for_secrets
from loadquay.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    build_trigram_index,
    find_candidates,
    scan_secrets,
)
from loadquay.llm.trigram_query import MATCH_ALL, Condition, build_trigram_query
from tests.llm.support import make_documents, edge_case_rows, generate_text
from tests.support import assert_rows, read_table_rows

RULES = BASE_RULES + FORMAT_RULES
SECRET_SAMPLES = [
    f'😀 API_KEY = "{"ab12" * 7}" and passwd:short',
    "token=token = hidden-by-the-failing-match",
    f"AKIA{'X' * 15} AKIA{'X' * 16} {'f' * 23}",
    "-----BEGIN TEST PRIVATE KEY-----\nbm90IGEga2V5\n-----END",
    f"ghp_{'x' * 36} xoxb-{'x' * 12} sk_live_{'x' * 16} AIza{'x' * 35}",
    f"Authorization: Bearer eyJ{'x' * 8}.eyJ{'y' * 8}.{'z' * 8}",
    f"{generate_text(1, 50_000)} db://user:not-a-password@example.com",
]
PATTERNS = [
    *(rule.pattern for rule in RULES),
    r"(ab|cd)+e?fg",
    r"x(?:yz){2,}w",
    r"(?i)(foo|b)ar|qu+x",
    r"ab[^c]de.fgh",
    r"(abc)?(dé|[f-h]){1,3}(?:ijk)*lm",
    r"(\w\w)abc\1",
]


def contains_literal(query, text):
    if isinstance(query, Condition):
        return (all if query.needs_all else any)(
            contains_literal(subquery, text) for subquery in query.parts
        )
    return query in text.encode().lower()


def scan_spans(rules, text):
    spans = (span for rule in rules for span in rule.spans(text or ""))
    return sorted(spans, key=lambda span: span[1])


@pytest.mark.parametrize("pattern", PATTERNS)
@settings(max_examples=30, deadline=None, database=None)
@given(st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    text = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert contains_literal(build_trigram_query(pattern), text)


def test_queries_contain_required_trigrams():
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]
    assert build_trigram_query(r"AKIA\d+").trigrams == {b"aki", b"kia"}
    assert build_trigram_query("abc|d") == build_trigram_query("(abc)*") == MATCH_ALL
    assert not contains_literal(
        build_trigram_query(BASE_RULES[0].pattern), "a pass for the secretary"[:-5]
    )


def test_index_contains_all_document_trigrams(spark):
    index_df = build_trigram_index(
        make_documents(spark, [(1, "ABab"), (2, "bab"), (3, "a")]).coalesce(1)
    )
    postings_df = index_df.selectExpr("string(unhex(hex(trigram)))", "explode(doc_ids)")
    assert_rows(postings_df, [("aba", 1), ("bab", 1), ("bab", 2)])


def test_candidates_are_documents_matching_any_query(spark):
    rows = list(enumerate(SECRET_SAMPLES))
    queries = [build_trigram_query(rule.pattern) for rule in FORMAT_RULES]
    queries.append(build_trigram_query(BASE_RULES[0].pattern))
    query_matches = [
        (
            doc_id,
            [i for i, query in enumerate(queries) if contains_literal(query, text)],
        )
        for doc_id, text in rows
    ]
    actual_df = find_candidates(
        build_trigram_index(make_documents(spark, rows)), queries
    )
    assert_rows(actual_df, [row for row in query_matches if row[1]])


def test_scans_injected_secrets_and_edge_case_rows(spark, any_size):
    rows = [
        *enumerate(SECRET_SAMPLES),
        (0, "clean twin"),
        (None, SECRET_SAMPLES[2]),
        *edge_case_rows(),
    ]
    expected = [(doc_id, scan_spans(RULES, text)) for doc_id, text in rows]
    assert {span[0] for _, spans in expected for span in spans} == {
        rule.kind for rule in RULES
    }
    assert [spans for _, spans in expected[:3]] == [
        [("assign", 2, 41), ("hex", 13, 41)],
        [],
        [("access", 20, 40)],
    ]
    assert_rows(
        scan_secrets(make_documents(spark, rows, clashing=["secrets", "queries"])),
        expected,
    )


@pytest.mark.parametrize("pattern", ["hidden-by", r"\d+"])
def test_prebuilt_index_supports_new_rule(spark, pattern):
    docs = make_documents(spark, list(enumerate(SECRET_SAMPLES)))
    rules = [SecretRule("new", pattern)]
    expected = [
        (doc_id, scan_spans(rules, text)) for doc_id, text in enumerate(SECRET_SAMPLES)
    ]
    assert_rows(scan_secrets(docs, rules, build_trigram_index(docs)), expected)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "a")]])
def test_tables_without_trigrams(spark, rows):
    assert_rows(
        scan_secrets(make_documents(spark, rows)), [(doc_id, []) for doc_id, _ in rows]
    )


def test_sample_documents_match_full_scan(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        spans = scan_spans(BASE_RULES, row["text"])
        serialized = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
        counts = [sum(span[0] == rule.kind for span in spans) for rule in BASE_RULES]
        expected.append(
            (
                row["doc_id"],
                *counts,
                sha256(serialized.encode()).hexdigest(),
                serialized,
            )
        )
    assert any(row[1] for row in expected)
    assert_rows(scan_documents_for_secrets(spark, data_dir), expected)


def test_assignment_span_covers_name_and_value(spark, tmp_path):
    cases = [
        ("é Token: 'abcdef'", (1, 0, 0), "assign:2:16"),
        ("password   =   abcde", (0, 0, 0), ""),
        (f"secret=AKIA{'X' * 16}", (1, 1, 0), "assign:0:27,access:7:27"),
        (f"{'0' * 23}apikey={'f' * 24}", (1, 0, 2), "hex:0:24,assign:23:54,hex:30:54"),
    ]
    rows = [(doc_id, text) for doc_id, (text, _, _) in enumerate(cases)]
    make_documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))
    expected = [
        (doc_id, *counts, sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (_, counts, spans) in enumerate(cases)
    ]
    assert_rows(scan_documents_for_secrets(spark, str(tmp_path)), expected)
