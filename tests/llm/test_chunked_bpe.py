"""Chunked BPE encoding matches the tokenizers library and decodes to the original text."""

from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loadquay.llm.chunked_bpe import (
    split_into_chunks,
    decode_ids,
    encode_documents,
    encode_with_reuse,
)
from loadquay.llm.plans import (
    BYTE_TOKENIZER,
    WORD_TOKENIZER,
    encode_and_decode_documents,
)
from loadquay.llm.vocabularies import TOKEN_ID_DTYPE, ByteVocabulary, get_tokenizer_path
from tests.llm.support import (
    make_documents,
    replace_random_words,
    reference_token_ids,
    library_tokenizer,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_rows, make_dataframe, collect_rows, read_table_rows

FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    "'s",
    "'ll",
    "'",
    "the",
    "a",
    "é",
    "語",
    "😀",
    "12",
    ".",
]


@pytest.fixture(scope="module")
def vocabulary():
    return ByteVocabulary(get_tokenizer_path(BYTE_TOKENIZER))


def pack_token_ids(ids):
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([*FRAGMENTS, "<|endoftext|>"]) | st.text(max_size=6),
        min_size=30,
    )
)
def test_encoding_matches_reference_across_chunk_boundaries(vocabulary, fragments):
    text = "".join(fragments)
    utf8 = text.encode()
    chunk_cache = {
        digest: vocabulary.encode(utf8[start:end])
        for digest, start, end in split_into_chunks(utf8, 16)
    }
    ids, shared_bytes = encode_with_reuse(utf8, chunk_cache, vocabulary, 16)
    assert (ids.tolist(), shared_bytes) == (
        reference_token_ids(BYTE_TOKENIZER, text),
        len(utf8),
    )


def test_inner_chunks_are_stable_when_passage_shifts():
    passage = generate_text(1, 600).encode()
    shifted_digests = {
        digest for digest, _, _ in split_into_chunks(b"a new opening " + passage, 64)
    }
    assert {
        digest for digest, _, _ in split_into_chunks(passage, 64)[2:]
    } < shifted_digests


def test_encodes_shared_passages_and_edge_case_rows(spark, vocabulary, any_size):
    passage = generate_text(1, 400)
    unspaced = generate_text(2, 900).replace(" ", "語")
    texts = [
        passage,
        f"{generate_text(3, 70)} {passage} {generate_text(4, 9)}",
        replace_random_words(passage, 5, 3),
    ]
    rows = [
        *enumerate([*texts, generate_text(6, 99), unspaced, f"x{unspaced}"]),
        *edge_case_rows(),
    ]
    docs = make_documents(spark, rows, clashing=["ids", "row_key", "digest"])
    encoded_df = encode_documents(docs, vocabulary, chunk_bytes=64)
    actual_df = encoded_df.select("doc_id", "ids", decode_ids("ids", vocabulary))
    assert_rows(
        actual_df,
        [
            (
                doc_id,
                pack_token_ids(reference_token_ids(BYTE_TOKENIZER, text)),
                text or "",
            )
            for doc_id, text in rows
        ],
    )
    shared_bytes = dict(collect_rows(encoded_df.select("doc_id", "shared_bytes")))
    assert (
        min(shared_bytes[doc_id] for doc_id in (0, 1, 2, 4, 5)) > len(passage) / 2
        and shared_bytes[3] == 0
    )


def test_long_whitespace_run_round_trips(vocabulary):
    text = "a" + "\n" * 1_100_000 + "b"
    assert vocabulary.decode(vocabulary.encode(text.encode())) == text


def test_decodes_truncated_characters_and_unknown_ids(spark, vocabulary):
    cases = [
        reference_token_ids(BYTE_TOKENIZER, "a😀語")[:-1],
        [50256, 999_999, 64],
        [],
        [187, 187],
    ]
    ids_df = make_dataframe(
        spark, "ids binary", [(pack_token_ids(ids),) for ids in cases] + [(None,)]
    )
    decode = library_tokenizer(BYTE_TOKENIZER).decode
    expected = [(decode(ids, skip_special_tokens=False),) for ids in cases] + [(None,)]
    assert_rows(ids_df.select(decode_ids("ids", vocabulary)), expected)


def test_empty_input(spark, vocabulary):
    assert_rows(encode_documents(make_documents(spark, []), vocabulary), [])


def test_byte_vocabulary_rejects_word_tokenizer():
    with pytest.raises(ValueError, match="ByteVocabulary"):
        ByteVocabulary(get_tokenizer_path(WORD_TOKENIZER))


def test_sample_documents_match_reference_tokenizer(spark, data_dir):
    expected = []
    for row in read_table_rows(data_dir, "documents"):
        ids = reference_token_ids(BYTE_TOKENIZER, row["text"])
        digests = (
            sha256(data).hexdigest()
            for data in (pack_token_ids(ids), row["text"].encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert_rows(
        encode_and_decode_documents(spark, data_dir).drop("shared_bytes"), expected
    )
