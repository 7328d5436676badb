"""BPE encoding with chunk-level deduplication across documents, and decoding.

Content-defined chunking with a rolling hash splits a passage into the same chunks regardless of
its position. Each chunk shared by several documents is encoded once and joined back to all of
them. A chunk boundary can fall inside a token, so the text around each boundary is then
re-encoded. The resulting token ids are identical to those from encoding the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.llm.batches import map_batches, sizes_to_offsets, sanitize_text
from loadquay.llm.vocabularies import TOKEN_ID_DTYPE, ByteVocabulary
from loadquay.operators.skew import balanced_join
from loadquay.scratch import Workspace

# Gear hash lookup table, indexed by byte value. A byte drops out of the hash after 16 shifts.
_GEAR_TABLE = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_MIN_CHUNK_BYTES = 16


def encode_documents(
    docs_df: DataFrame, vocabulary: ByteVocabulary, chunk_bytes: int = 512
) -> DataFrame:
    """Return ``(doc_id, ids, n_tokens, shared_bytes)`` for each ``(doc_id, text)`` row.

    ``ids`` holds packed token ids, and ``shared_bytes`` counts the bytes in shared chunks.
    ``chunk_bytes`` is the average chunk size; it affects performance but never the ids.

    Null or empty text produces no ids, and long text is not truncated. Duplicate rows and rows with
    a null ``doc_id`` are preserved. Other columns are ignored, and empty input gives empty output.
    """
    # row_key is only a join key. Chunks are looked up by digest, so key collisions are harmless.
    keyed_df = docs_df.select(F.col("doc_id").cast("long"), sanitize_text())
    keyed_df = keyed_df.withColumn("row_key", F.xxhash64("doc_id", "text"))
    compressed_df = _compress_texts(keyed_df)
    with Workspace(docs_df.sparkSession) as workspace:
        occurrences_df = workspace.store(_list_chunk_occurrences(keyed_df, chunk_bytes))
        encoded_chunks_df = workspace.store(
            _encode_shared_chunks(
                compressed_df, occurrences_df, vocabulary, chunk_bytes
            )
        )
        chunks_by_row_df = workspace.result(
            balanced_join(occurrences_df, encoded_chunks_df, ["digest"], "inner")
            .groupBy("row_key")
            .agg(F.collect_list(F.struct("digest", "ids")).alias("chunks"))
        )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        id_dtype = _get_min_id_dtype(vocabulary)
        results = []
        for text, chunks in zip(_decompress_texts(batch), batch["chunks"].to_pylist()):
            chunk_cache = {
                chunk["digest"]: np.frombuffer(chunk["ids"], id_dtype)
                for chunk in chunks or ()
            }
            results.append(
                encode_with_reuse(text, chunk_cache, vocabulary, chunk_bytes)
            )
        return {
            "doc_id": batch["doc_id"],
            "ids": [ids.tobytes() for ids, _ in results],
            "n_tokens": [len(ids) for ids, _ in results],
            "shared_bytes": [shared_bytes for _, shared_bytes in results],
        }

    schema = "doc_id long, ids binary, n_tokens long, shared_bytes long"
    return map_batches(
        compressed_df.join(chunks_by_row_df, "row_key", "left"), encode_batch, schema
    )


def decode_ids(ids: Column | str, vocabulary: ByteVocabulary) -> Column:
    """Decode packed token ids to text, including special tokens. Null input returns null."""

    def decode(packed_ids: pa.Array) -> pa.Array:
        texts = (
            (
                None
                if value is None
                else vocabulary.decode(np.frombuffer(value, TOKEN_ID_DTYPE))
            )
            for value in packed_ids.to_pylist()
        )
        return pa.array(texts, pa.string())

    return F.arrow_udf(decode, "string")(ids)


def split_into_chunks(text: bytes, chunk_bytes: int) -> list[tuple[bytes, int, int]]:
    """Return ``(digest, start, end)`` for each chunk, never splitting a UTF-8 character."""
    data = np.frombuffer(text, np.uint8)
    rolling_hash = _GEAR_TABLE.take(data)
    for shift in (1, 2, 4, 8):
        rolling_hash[shift:] += rolling_hash[:-shift] << shift
    boundaries = np.flatnonzero(rolling_hash < (1 << 16) // chunk_bytes)
    boundaries = boundaries[data[boundaries] & 0xC0 != 0x80]
    boundaries = boundaries[np.diff(boundaries, prepend=0) >= _MIN_CHUNK_BYTES].tolist()
    spans = zip([0, *boundaries], [*boundaries, len(text)]) if text else ()
    return [
        (xxhash.xxh3_128_digest(text[start:end]), start, end) for start, end in spans
    ]


def encode_with_reuse(
    text: bytes,
    chunk_cache: Mapping[bytes, np.ndarray],
    vocabulary: ByteVocabulary,
    chunk_bytes: int,
) -> tuple[np.ndarray, int]:
    """Encode text, reusing cached chunks. Return the token ids and the number of bytes reused."""
    parts = []
    boundaries = []
    offset = 0
    shared_bytes = 0
    for digest, start, end in (
        split_into_chunks(text, chunk_bytes) if chunk_cache else ()
    ):
        if digest in chunk_cache:
            if offset < start:
                parts.append(vocabulary.encode(text[offset:start]))
            parts.append(chunk_cache[digest])
            boundaries += [start, end]
            offset = end
            shared_bytes = shared_bytes + end - start
    draft_ids = np.concatenate(
        [*parts, vocabulary.encode(text[offset:])], dtype=TOKEN_ID_DTYPE
    )
    return (
        _repair_chunk_boundaries(text, draft_ids, boundaries, vocabulary)
        if boundaries
        else draft_ids
    ), shared_bytes


def _repair_chunk_boundaries(
    text: bytes,
    draft_ids: np.ndarray,
    boundaries: Sequence[int],
    vocabulary: ByteVocabulary,
) -> np.ndarray:
    """Re-encode a window around each boundary, widening it until both ends match ``draft_ids``.

    Windows end only at anchors, where ASCII whitespace follows a visible ASCII character. Byte-
    level BPE always splits there regardless of context, so a match is never coincidental.
    """
    data = np.frombuffer(text, np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    is_anchor = np.ones(len(data) + 1, bool)
    is_anchor[1:-1] = (data[:-1] > 0x20) & (data[:-1] < 0x7F) & is_whitespace[1:]
    anchors = np.flatnonzero(is_anchor)
    token_offsets = np.searchsorted(
        sizes_to_offsets(vocabulary.token_lengths[draft_ids]), anchors
    )

    parts = []
    prev_right = 0
    last_anchor = len(anchors) - 1
    for right in np.searchsorted(anchors, boundaries).tolist():
        if right <= prev_right:
            continue
        left = right - 1
        while True:
            window_ids = vocabulary.encode(text[anchors[left] : anchors[right]])
            left_differs = (
                left > prev_right and window_ids[0] != draft_ids[token_offsets[left]]
            )
            right_differs = (
                right < last_anchor
                and window_ids[-1] != draft_ids[token_offsets[right] - 1]
            )
            if not (left_differs or right_differs):
                break
            left = left - int(left_differs)
            right = right + int(right_differs)
        parts += [
            draft_ids[token_offsets[prev_right] : token_offsets[left]],
            window_ids,
        ]
        prev_right = right
    return np.concatenate(
        [*parts, draft_ids[token_offsets[prev_right] :]], dtype=TOKEN_ID_DTYPE
    )


def _list_chunk_occurrences(keyed_df: DataFrame, chunk_bytes: int) -> DataFrame:
    def list_chunks(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        digests = [
            {digest for digest, _, _ in split_into_chunks(text, chunk_bytes)}
            for text in texts
        ]
        return {
            "row_key": np.repeat(
                batch["row_key"].to_numpy(),
                [len(row_digests) for row_digests in digests],
            ),
            "digest": pa.array(
                [digest for row_digests in digests for digest in row_digests],
                pa.binary(),
            ),
        }

    return map_batches(
        keyed_df.drop("doc_id"), list_chunks, "row_key long, digest binary"
    )


def _encode_shared_chunks(
    compressed_df: DataFrame,
    occurrences_df: DataFrame,
    vocabulary: ByteVocabulary,
    chunk_bytes: int,
) -> DataFrame:
    """Return ``(digest, ids)`` for each shared chunk, encoded from the row with the lowest key."""
    assignments_df = (
        occurrences_df.groupBy("digest")
        .agg(F.min("row_key").alias("row_key"), F.count("*").alias("holders"))
        .filter("holders > 1")
        .groupBy("row_key")
        .agg(F.collect_list("digest").alias("digests"))
    )

    def encode_batch(batch: pa.RecordBatch) -> dict:
        id_dtype = _get_min_id_dtype(vocabulary)
        chunks = {}
        for text, assigned_digests in zip(
            _decompress_texts(batch), map(set, batch["digests"].to_pylist())
        ):
            for digest, start, end in split_into_chunks(text, chunk_bytes):
                if digest in assigned_digests:
                    chunks[digest] = text[start:end]
        ids = [
            vocabulary.encode(chunk).astype(id_dtype).tobytes()
            for chunk in chunks.values()
        ]
        return {
            "digest": pa.array(chunks, pa.binary()),
            "ids": pa.array(ids, pa.binary()),
        }

    source_rows_df = compressed_df.join(assignments_df, "row_key").dropDuplicates(
        ["row_key"]
    )
    return map_batches(source_rows_df, encode_batch, "digest binary, ids binary")


def _compress_texts(keyed_df: DataFrame) -> DataFrame:
    """Compress each text before the shuffle, as Spark's default codec has no entropy coding."""

    def compress_batch(batch: pa.RecordBatch) -> dict:
        compressor = zstandard.ZstdCompressor(level=1)
        texts = batch["text"].cast(pa.binary()).to_pylist()
        compressed = [compressor.compress(text) for text in texts]
        return {
            "doc_id": batch["doc_id"],
            "row_key": batch["row_key"],
            "packed": compressed,
        }

    return map_batches(
        keyed_df, compress_batch, "doc_id long, row_key long, packed binary"
    )


def _decompress_texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    return map(zstandard.ZstdDecompressor().decompress, batch["packed"].to_pylist())


def _get_min_id_dtype(vocabulary: ByteVocabulary) -> np.dtype:
    return np.min_scalar_type(len(vocabulary.token_lengths) - 1)
