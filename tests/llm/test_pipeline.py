"""The packed sequences reflect the output of every pipeline stage. All PII is synthetic."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from loadquay.llm.feistel import FeistelCipher
from loadquay.llm.plans import WORD_TOKENIZER, get_pseudonym_key
from loadquay.llm.pseudonyms import rewrite_text
from loadquay.llm.tables import CORPUS_SCHEMAS
from loadquay.llm.vocabularies import TOKEN_ID_DTYPE
from loadquay.sources.tables import table_path
from tests.llm.support import (
    replace_random_words,
    make_labelled_texts,
    reference_token_ids,
    edge_case_rows,
    generate_text,
)
from tests.support import make_arrow_table, assert_rows, make_dataframe, collect_rows

LABELLED = make_labelled_texts(range(240))


def to_document_rows(rows):
    return [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text, *_ in rows
    ]


def write_data_folder(folder, rows, labelled_rows):
    tables = {
        "documents": to_document_rows(rows),
        "labels": [(doc_id, None, label) for doc_id, _, label in labelled_rows],
    }
    for name, table_rows in tables.items():
        pq.write_table(
            make_arrow_table(CORPUS_SCHEMAS[name], table_rows), table_path(folder, name)
        )
    return str(folder)


def test_pipeline_end_to_end(spark, tmp_path):
    original = generate_text("original", 300)
    pii_text = f"{generate_text('letter', 50)} ann@example.com 192.0.2.7"
    injected_rows = [
        (300, original),
        (301, original),
        (302, replace_random_words(original, 1, 2)),
        (303, pii_text),
    ]
    segments_df = corpus_pipeline.run(
        spark, write_data_folder(tmp_path, LABELLED + injected_rows, LABELLED)
    )
    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(
        collect_rows(segments_df.select("doc_id", "start", "ids"))
    ):
        ids_by_doc[doc_id] += np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()

    pseudonymized, spans = rewrite_text(
        pii_text, FeistelCipher(get_pseudonym_key(spark))
    )
    expected_texts = {doc_id: text for doc_id, text, toxic in LABELLED if not toxic} | {
        300: original,
        303: pseudonymized,
    }
    assert len(spans) == 2
    assert ids_by_doc == {
        doc_id: [*reference_token_ids(WORD_TOKENIZER, text), 1]
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows(spark, tmp_path, name):
    rows = to_document_rows(edge_case_rows())
    conflicting_columns = (
        f"1 AS {column}" for column in ("toxicity", "place", "pii_spans", "start")
    )
    docs = make_dataframe(spark, CORPUS_SCHEMAS["documents"], rows).selectExpr(
        "*", *conflicting_columns
    )
    stage = dict(corpus_pipeline.STAGES)[name]
    actual_df = stage(spark, docs, write_data_folder(tmp_path, LABELLED, LABELLED))
    if name == "packing":
        assert_rows(
            actual_df.filter("start = 0").select("doc_id"), [row[:1] for row in rows]
        )
    elif name == "near_duplicates":
        assert_rows(actual_df, {row for row in rows if row[0] is not None})
    else:
        assert_rows(actual_df, rows)


def test_empty_input(spark, tmp_path):
    assert_rows(corpus_pipeline.run(spark, write_data_folder(tmp_path, [], [])), [])
