"""Arrow batching and shared array helpers for Python tasks that process text."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB, unless the session already has a limit configured.

    A task's arrays can be tens of times larger than its input batch. The setting is not restored
    because DataFrames are evaluated lazily; it does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, str(_MAX_BATCH_BYTES))


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def map_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply ``batch_fn``, which returns a dict of columns, to each size-limited batch of ``df``."""

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(batch_fn(batch))

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(map_partition, schema)


class WordBatch(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def respelled(self, replacements: pa.Array) -> WordBatch:
        """Map each distinct word to its entry in ``replacements``; deduplicate the dictionary."""
        encoded = replacements.dictionary_encode()
        return WordBatch(
            encoded.dictionary, encoded.indices.to_numpy()[self.codes], self.offsets
        )


def split_words(texts: pa.Array) -> WordBatch:
    """Split on ASCII whitespace and dictionary-encode, so each word is processed once per batch."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = (tokens if is_word.all() else tokens.filter(is_word)).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[token_lists.offsets.to_numpy()]
    return WordBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment, returning 0 for empty ones. ``offsets`` must cover all of ``values``."""
    sums = np.zeros(len(offsets) - 1, np.result_type(values.dtype, np.int64))
    is_nonempty = offsets[:-1] < offsets[1:]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values in a sorted array."""
    is_run_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)
