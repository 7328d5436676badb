"""Packed segments fill their sequences without gaps and reassemble into the input documents."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadquay.llm.packing import assemble_sequences, pack_documents
from loadquay.llm.plans import WORD_TOKENIZER, pack_training_sequences
from loadquay.llm.vocabularies import TOKEN_ID_DTYPE, WordVocabulary, get_tokenizer_path
from tests.llm.support import (
    make_documents,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, collect_rows, read_table_rows


@pytest.fixture(scope="module")
def vocabulary():
    return WordVocabulary(get_tokenizer_path(WORD_TOKENIZER))


def unpacked(ids):
    return np.frombuffer(ids, TOKEN_ID_DTYPE).tolist()


def assert_matches_reference_tokenizer(vocabulary, texts):
    actual = map(
        unpacked, vocabulary.encode_texts(pa.array(texts, pa.string())).to_pylist()
    )
    assert list(actual) == [reference_token_ids(WORD_TOKENIZER, text) for text in texts]


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.text() | st.text(st.characters(max_codepoint=0x190)), max_size=5))
def test_arbitrary_text_matches_reference_tokenizer(vocabulary, texts):
    assert_matches_reference_tokenizer(vocabulary, texts)


def test_all_tokens_and_latin_letters_match_reference_tokenizer(vocabulary):
    tokens = " ".join(library_tokenizer(WORD_TOKENIZER).get_vocab()).replace("</w>", "")
    letters = " ".join(
        f"{chr(codepoint)} a{chr(codepoint)}'S" for codepoint in range(0x250)
    )
    assert_matches_reference_tokenizer(vocabulary, [tokens, letters])


@pytest.mark.parametrize("length", [7, 2048])
def test_segments_are_contiguous_and_cover_all_documents(spark, vocabulary, length):
    rows = [
        (doc_id, generate_text(doc_id, doc_id * 7)) for doc_id in range(30)
    ] + edge_case_rows()
    docs = make_documents(spark, rows, clashing=["ids", "partition", "start", "offset"])
    segments = pack_documents(docs, vocabulary, 1, length).toArrow().to_pylist()
    reassembled, position = [], 0
    for segment in sorted(
        segments, key=lambda segment: (segment["sequence_id"], segment["offset"])
    ):
        assert (segment["sequence_id"], segment["offset"]) == divmod(position, length)
        assert (
            0
            < segment["length"]
            == len(unpacked(segment["ids"]))
            <= length - segment["offset"]
        )
        if segment["start"] == 0:
            reassembled.append((segment["doc_id"], segment["doc_tokens"], []))
        assert segment["start"] == len(reassembled[-1][2])
        reassembled[-1][2].extend(unpacked(segment["ids"]))
        position += segment["length"]
    expected = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), 1])
        for doc_id, text in rows
    ]
    assert Counter(
        (doc_id, doc_tokens, tuple(ids)) for doc_id, doc_tokens, ids in reassembled
    ) == Counter((doc_id, len(ids), tuple(ids)) for doc_id, ids in expected)


def test_sequences_are_padded_and_record_segment_boundaries(spark, vocabulary):
    docs = (
        make_documents(spark, [(1, "a b c d"), (2, "e")])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    sequences_df = assemble_sequences(pack_documents(docs, vocabulary, 1, 4), 0, 4)
    a, b, c, d, e = reference_token_ids(WORD_TOKENIZER, "a b c d e")
    assert sorted(
        (sequence_id, unpacked(ids), segments)
        for sequence_id, ids, segments in collect_rows(sequences_df)
    ) == [
        (0, [a, b, c, d], ((0, 4, 1, 0),)),
        (1, [1, e, 1, 0], ((0, 1, 1, 4), (1, 2, 2, 0))),
    ]


def test_empty_input(spark, vocabulary):
    assert_rows(pack_documents(make_documents(spark, []), vocabulary, 1), [])


def test_sample_documents_pack_into_full_sequences(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    ids = {
        row["doc_id"]: [*reference_token_ids(WORD_TOKENIZER, row["text"]), 1]
        for row in rows
    }
    sequence_lengths = Counter()
    for doc_id, start, length, checksum, doc_tokens, sequence_id, _ in collect_rows(
        pack_training_sequences(spark, data_dir)
    ):
        assert doc_tokens == len(ids[doc_id])
        assert checksum == zlib.crc32(
            np.array(ids[doc_id][start : start + length], TOKEN_ID_DTYPE)
        )
        sequence_lengths[sequence_id] += length
    assert sequence_lengths.total() == sum(map(len, ids.values()))
    assert {
        sequence_lengths[sequence_id]
        for sequence_id in range(len(sequence_lengths) - 1)
    } == {2048}
