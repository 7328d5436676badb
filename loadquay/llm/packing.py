"""Pack documents into fixed-length training sequences by concatenating and chunking their tokens.

The documents' tokens form a single stream in partition order. The first pass materializes each
document with its offset within its partition. A prefix sum over the partitions' token counts gives
each partition's start offset, so the second pass can compute global offsets and split at multiples
of the sequence length. No tokens are sorted or shuffled, and only the last sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadquay.llm.batches import limit_arrow_batch_size, sizes_to_offsets, sanitize_text
from loadquay.llm.vocabularies import TOKEN_ID_DTYPE, WordVocabulary
from loadquay.scratch import materialize

_ID_BYTES = TOKEN_ID_DTYPE.itemsize


def pack_documents(
    docs: DataFrame,
    vocabulary: WordVocabulary,
    end_id: int,
    sequence_length: int = 2048,
) -> DataFrame:
    """Tokenize ``(doc_id, text)`` rows, append ``end_id`` to each, and split them into segments.

    The result has one row per segment: ``doc_id``, ``start`` (token offset within the document),
    ``length``, ``ids`` (packed), ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset
    within the sequence). Sequences are numbered from 0 and filled without gaps.

    Null or empty text yields just ``end_id``, and long text spans as many sequences as it needs.
    Every row is packed, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input returns an empty DataFrame.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be positive")
    # Materialize so that losing an executor cannot change the offsets between the two passes.
    tokenized = materialize(_tokenize(docs, vocabulary, end_id))
    # Small enough to broadcast: two numbers per first-pass task, or megabytes for a million tasks.
    partition_offsets = F.broadcast(_compute_partition_offsets(tokenized))
    seq_len = f"{sequence_length}L"
    sequence_ids = F.expr(f"sequence(head DIV {seq_len}, (tail - 1) DIV {seq_len})")
    return (
        tokenized.join(partition_offsets, "partition")
        .withColumn("head", F.expr("partition_start + local_start"))
        .withColumn("tail", F.expr("head + doc_tokens"))
        .withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn("start", F.expr(f"greatest(sequence_id * {seq_len} - head, 0)"))
        .withColumn(
            "length",
            F.expr(f"least(tail, (sequence_id + 1) * {seq_len}) - head - start"),
        )
        .selectExpr(
            "doc_id",
            "start",
            "length",
            f"substring(ids, start * {_ID_BYTES} + 1, length * {_ID_BYTES}) AS ids",
            "doc_tokens",
            "sequence_id",
            f"(head + start) % {seq_len} AS offset",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Concatenate segments into ``(sequence_id, ids, boundaries)``, padding ids to full length.

    ``boundaries`` lists each segment's ``offset``, ``length``, ``doc_id`` and ``start`` in order,
    as needed to mask cross-document attention.
    """
    segment = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("pieces")
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, segment_ids: F.concat(acc, segment_ids)
    )
    return grouped.select(
        "sequence_id",
        F.rpad(ids, sequence_length * _ID_BYTES, F.lit(_pack_token_id(pad_id))).alias(
            "ids"
        ),
        F.transform("pieces", lambda segment: segment.dropFields("ids")).alias(
            "boundaries"
        ),
    )


def _tokenize(docs: DataFrame, vocabulary: WordVocabulary, end_id: int) -> DataFrame:
    def tokenize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        batch_start = 0
        for batch in batches:
            ids = vocabulary.encode_texts(batch["text"])
            offsets = batch_start + sizes_to_offsets(
                pc.binary_length(ids).to_numpy() // _ID_BYTES + 1
            )
            batch_start = offsets[-1]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": ids,
                    "doc_tokens": offsets[1:] - offsets[:-1],
                    "local_start": offsets[:-1],
                }
            )

    limit_arrow_batch_size(docs.sparkSession)
    return (
        docs.select(F.col("doc_id").cast("long"), sanitize_text())
        .mapInArrow(
            tokenize_partition,
            "doc_id long, ids binary, doc_tokens long, local_start long",
        )
        .withColumn("ids", F.concat("ids", F.lit(_pack_token_id(end_id))))
        .withColumn("partition", F.spark_partition_id())
    )


def _compute_partition_offsets(tokenized: DataFrame) -> DataFrame:
    totals = tokenized.groupBy("partition").agg(F.sum("doc_tokens").alias("tokens"))
    running_total = F.sum("tokens").over(Window.orderBy("partition"))
    return totals.select(
        "partition", (running_total - F.col("tokens")).alias("partition_start")
    )


def _pack_token_id(token_id: int) -> bytes:
    return token_id.to_bytes(_ID_BYTES, "little")
