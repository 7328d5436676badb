"""Decoding a sketch difference by peeling recovers exactly the added and removed paragraphs."""

from pyspark.sql import functions as F

from loadquay.llm.paragraph_sketch import (
    compare_versions,
    build_fingerprint,
    hash_paragraphs,
    peel_sketch,
    serialize_sketch,
    subtract_sketches,
)
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows, make_dataframe, physical_plan, collect_rows

SCHEMA = "text string, new_text string"


def make_paragraphs(start, end):
    return "\n".join(f"paragraph {i}" for i in range(start, end))


def jaccard_similarity(*texts):
    old, new = (
        {line.strip(" \t\r") for line in (text or "").split("\n")} - {""}
        for text in texts
    )
    return len(old & new) / len(old | new) if old | new else 1.0


def test_compares_versions_across_diff_sizes_and_edge_cases(spark):
    rows = [
        (make_paragraphs(0, 60), make_paragraphs(shift, 60 + shift // 2))
        for shift in range(0, 100, 3)
    ]
    rows += [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS]
    rows += [
        (make_paragraphs(0, 8_000), make_paragraphs(5_000, 9_000)),
        ("a\nb\na", " b\r\n\na"),
        rows[1],
    ]
    versions_df = make_dataframe(spark, SCHEMA, rows).selectExpr(
        "*", "1 AS likeness", "2 AS digests"
    )
    diff_df = compare_versions(versions_df)
    old = hash_paragraphs("text")
    new = hash_paragraphs("new_text")
    actual_df = diff_df.select(
        "likeness",
        F.col("removed") == F.sort_array(F.array_except(old, new)),
        F.col("added") == F.sort_array(F.array_except(new, old)),
        "digests",
    )
    assert_rows(actual_df, [(jaccard_similarity(*row), True, True, 2) for row in rows])
    assert not any(
        operator in physical_plan(diff_df)
        for operator in ("Python", "Arrow", "Exchange")
    )


def test_sketch_size_scales_with_diff_not_text_length(spark):
    rows = [
        (make_paragraphs(0, 3_000), make_paragraphs(2, 3_001)),
        (make_paragraphs(0, 200), None),
    ]
    assert collect_rows(
        compare_versions(make_dataframe(spark, SCHEMA, rows)).select("cells")
    ) == [(48,), (768,)]


def test_stored_sketches_decode_small_diff_and_report_large_diff_as_undecoded(spark):
    rows = [
        (make_paragraphs(0, 500), make_paragraphs(3, 502)),
        (make_paragraphs(0, 500), ""),
    ]
    old, new = (build_fingerprint(column)["sketch"] for column in ("text", "new_text"))
    decoded_df = make_dataframe(spark, SCHEMA, rows).select(
        peel_sketch(subtract_sketches(old, new)).alias("p")
    )
    sizes_df = decoded_df.selectExpr("size(p.removed)", "size(p.added)", "size(p.rest)")
    assert collect_rows(sizes_df) == [(3, 2, 0), (0, 0, 48)]


def test_equal_texts_have_equal_fingerprints(spark):
    texts_df = make_dataframe(
        spark, "text string", [("a\nb",), ("a\nb",), ("a\nc",), ("",), (None,)]
    )
    fingerprints_df = texts_df.select(
        serialize_sketch(build_fingerprint("text")["sketch"])
    )
    serialized = [text for (text,) in collect_rows(fingerprints_df)]
    assert serialized[0] == serialized[1] != serialized[2] and serialized[3:] == [
        "48",
        "48",
    ]


def test_empty_input(spark):
    assert_rows(compare_versions(make_dataframe(spark, SCHEMA, [])), [])
