"""Check the toxicity classifier's held-out accuracy. Toxic texts and misspellings are synthetic."""

import pytest

from loadquay.llm import toxicity
from loadquay.llm.plans import score_document_toxicity
from loadquay.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from tests.llm.support import (
    make_documents,
    make_labelled_texts,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, make_dataframe, collect_rows, read_table_rows

LABEL_SCHEMA = "doc_id bigint, toxic int"


def fit_model(spark, labelled_rows, config=TrainingConfig(), more_labels=()):
    docs = make_documents(
        spark,
        [row[:2] for row in labelled_rows] + edge_case_rows(),
        clashing=["toxic", "fits"],
    )
    labels_df = make_dataframe(
        spark, LABEL_SCHEMA, [*(row[::2] for row in labelled_rows), *more_labels]
    )
    return fit_toxicity(docs, labels_df.selectExpr("*", "'extra' AS text"), config)


def score_rows(spark, model, rows):
    docs = make_documents(spark, rows, clashing=["toxicity"])
    return collect_rows(score_toxicity(docs, model).select("doc_id", "toxicity"))


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [
        (1000, 0),
        (1001, None),
        (1004, 0),
        (1004, 0),
        (None, 1),
        (77_777, 1),
        (1003, 7),
    ]
    return fit_model(
        spark, make_labelled_texts(range(240)), more_labels=edge_case_labels
    )


def test_classifies_held_out_texts(spark, model):
    held_out = make_labelled_texts(range(500, 600))
    scores = dict(score_rows(spark, model, [row[:2] for row in held_out]))
    assert [int(scores[doc_id] >= 0.5) for doc_id, _, _ in held_out] == [
        label for *_, label in held_out
    ]


def test_generalizes_to_unseen_misspellings(spark, model):
    rows = [
        (1, f"{generate_text(1, 30)} blockheadd numbskul dimmwit"),
        (2, f"{generate_text(1, 30)} weather"),
    ]
    scores = dict(score_rows(spark, model, rows))
    assert scores[1] > 0.5 > scores[2]


def test_end_of_long_text_affects_score(spark, model):
    clean_text = generate_text(1, 30_000)
    scores = dict(
        score_rows(
            spark, model, [(1, clean_text), (2, clean_text + " blockhead" * 100)]
        )
    )
    assert scores[2] > scores[1]


def test_edge_case_rows_score_as_non_toxic(spark, model):
    actual = score_rows(spark, model, edge_case_rows())
    assert len(actual) == len(edge_case_rows()) and all(
        0 <= score < 0.5 for _, score in actual
    )
    assert len({score for doc_id, score in actual if doc_id in (1000, 1001, 1002)}) == 1
    assert_rows(score_toxicity(make_documents(spark, []), model), [])


@pytest.mark.parametrize("label", [None, 0, 1])
def test_training_without_both_classes_gives_constant_score(spark, label):
    model = fit_model(spark, [(1, "some text", label)])
    (score,) = {
        score for _, score in score_rows(spark, model, [(1, "some text"), (2, None)])
    }
    assert (score >= 0.5) == (label == 1)


@pytest.mark.parametrize(
    "training",
    [TrainingConfig(rows_per_class=7), TrainingConfig(bytes_per_class=2_500)],
)
def test_training_sample_respects_per_class_limits(spark, monkeypatch, training):
    monkeypatch.setattr(toxicity, "train", lambda texts, labels, _: labels.tolist())
    labels = fit_model(spark, make_labelled_texts(range(240)), training)
    assert 0 < labels.count(0) <= 7 and 0 < labels.count(1) <= 7


def test_held_out_recall_on_sample_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(data_dir, "labels")
    }
    actual = collect_rows(score_document_toxicity(spark, data_dir))
    assert len(actual) == len(read_table_rows(data_dir, "documents"))
    pairs = [
        (labels[doc_id], prediction)
        for doc_id, held_out, _, prediction in actual
        if held_out and doc_id in labels
    ]
    for label, min_recall in ((0, 0.9), (1, 0.8)):
        assert pairs.count((label, label)) >= min_recall * sum(
            true_label == label for true_label, _ in pairs
        )
