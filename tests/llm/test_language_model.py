"""Check HMM recursions against path enumeration, and the model against counts and held-out text."""

import math
from itertools import pairwise, product
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from loadquay import llm
from loadquay.llm.batches import sizes_to_offsets, split_words
from loadquay.llm.baum_welch import HiddenMarkovModel, PackedSequences
from loadquay.llm.language_model import fit_language_model, score_documents
from loadquay.llm.plans import score_document_likelihood
from loadquay.sources.tables import table_path
from tests.llm.support import make_documents, edge_case_rows, generate_text, words_of
from tests.support import assert_rows, collect_rows

UNIGRAM = np.array([0.1, 0.2, 0.3, 0.4])
SMALL_MODEL = HiddenMarkovModel.initial(UNIGRAM, states=3, seed=1)
SYMBOLS = [[1, 2], [0], [3, 3, 1, 0, 2], [2, 1]]


def pack_sequences(sequences):
    return PackedSequences(
        np.concatenate(sequences),
        sizes_to_offsets([len(sequence) for sequence in sequences]),
    )


def path_probabilities(model, symbols):
    return {
        path: model.start[path[0]]
        * math.prod(model.transition[transition] for transition in pairwise(path))
        * math.prod(model.emission[pair] for pair in zip(symbols, path))
        for path in product(range(len(model.start)), repeat=len(symbols))
    }


def test_forward_algorithm_matches_path_enumeration():
    expected = [
        math.log10(sum(path_probabilities(SMALL_MODEL, symbols).values()))
        for symbols in SYMBOLS
    ]
    assert SMALL_MODEL.log10_likelihoods(pack_sequences(SYMBOLS)) == pytest.approx(
        expected, 1e-12
    )


def test_expected_counts_match_path_enumeration():
    start_counts = np.zeros(3)
    transition_counts = np.zeros((3, 3))
    emission_counts = np.zeros((4, 3))
    for symbols in SYMBOLS:
        paths = path_probabilities(SMALL_MODEL, symbols)
        for path, probability in paths.items():
            posterior = probability / sum(paths.values())
            start_counts[path[0]] += posterior
            np.add.at(emission_counts, (symbols, path), posterior)
            for transition in pairwise(path):
                transition_counts[transition] += posterior
    counts = SMALL_MODEL.expected_counts(pack_sequences(SYMBOLS))
    assert counts.to_vector() == pytest.approx(
        np.vstack([start_counts, transition_counts, emission_counts]).ravel(), 1e-5
    )


def reference_scores(model, word_counts, text):
    """Compute token counts and unigram and HMM log10 likelihoods, one word at a time."""
    words, hmm = words_of(text), model.states
    tokenized = split_words(pa.array([" ".join(words)]))
    symbols = model.lexicon.look_up(tokenized)[0][tokenized.codes]
    frequencies = [*(word_counts.get(word, 0) for word in words), model.n_texts]
    hmm_score, state_probs = 0.0, hmm.start
    for symbol, count in zip([*symbols, 0], frequencies):
        state_probs = state_probs * hmm.emission[symbol]
        hmm_score += math.log10(state_probs.sum() * (count + 1) / model.shares[symbol])
        state_probs = state_probs / state_probs.sum() @ hmm.transition
    unigram_score = sum(
        math.log10((c + 1) / (model.n_tokens + model.n_distinct + 1))
        for c in frequencies
    )
    return (
        len(frequencies),
        sum(count > 0 for count in frequencies),
        unigram_score,
        hmm_score,
    )


def test_scores_edge_case_rows_with_truncated_lexicon(spark, large):
    rows = [
        (doc_id, generate_text(doc_id, 40)) for doc_id in range(20)
    ] + edge_case_rows()
    docs = make_documents(spark, rows, clashing=["word", "count", "score", "fold"])
    model = fit_language_model(
        docs.filter("NOT doc_id <=> 3"), 3, 2, 1, lexicon_words=0
    )
    word_counts = dict(collect_rows(model.word_counts))
    assert 0 < len(model.lexicon.words) < len(word_counts)
    assert model.n_tokens == sum(
        len(words_of(text)) + 1 for doc_id, text in rows if doc_id != 3
    )

    actual = sorted(collect_rows(score_documents(docs, model).fillna(-1, "doc_id")))
    expected = sorted(
        (-1 if doc_id is None else doc_id, *reference_scores(model, word_counts, text))
        for doc_id, text in rows
    )
    assert actual == [pytest.approx(row, 1e-9) for row in expected]

    # Each entry of model.shares sums its words' smoothed counts, plus one unseen word per class.
    symbols, _ = model.lexicon.look_up(split_words(pa.array([" ".join(word_counts)])))
    smoothed_totals = np.bincount(
        symbols, np.array(list(word_counts.values())) + 1, len(model.shares)
    )
    assert (model.shares - smoothed_totals)[1:].tolist() == [1] * 4096 + [
        0
    ] * model.lexicon.n_own


def test_model_fitted_on_empty_input(spark):
    model = fit_language_model(make_documents(spark, []), warm_up_folds=0, passes=1)
    assert_rows(score_documents(make_documents(spark, []), model), [])
    ((*unigram_fields, hmm_score),) = collect_rows(
        score_documents(make_documents(spark, [(1, "a b")]), model)
    )
    assert unigram_fields == [1, 3, 0, 0.0] and -20 < hmm_score < 0


def test_sample_unigram_scores_match_sql_and_hmm_beats_them_on_held_out_data(
    spark, data_dir
):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW documents AS FROM '{table_path(data_dir, 'documents')}'"
        )
        query = (Path(llm.__file__).parent / "sql" / "unigram_scores.sql").read_text()
        expected = sorted(conn.sql(query).fetchall())
    actual = sorted(collect_rows(score_document_likelihood(spark, data_dir)))
    assert [row[:-1] for row in actual] == [
        pytest.approx(row, 1e-9) for row in expected
    ]
    held_out = [row for row in actual if row[1]]
    gain_per_token = sum(
        hmm_score - unigram_score for *_, unigram_score, hmm_score in held_out
    ) / sum(row[2] for row in held_out)
    assert gain_per_token > 0.2
