"""A hidden Markov language model, trained with Baum-Welch on a full corpus.

Each text is tokenized into ASCII-lowercased words followed by an end token. Hidden states emit
symbols: the end token, a frequent word, or the suffix-based class of a rarer word. Within a class,
word probabilities use add-one smoothing, with one extra pseudocount shared by all unseen words.
This bounds the size of the tables held by each task, while every word in the corpus still gets its
own probability from a word count table that stays distributed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.llm.batches import (
    WordBatch,
    map_batches,
    sizes_to_offsets,
    sum_segments,
    split_words,
    sanitize_text,
)
from loadquay.llm.baum_welch import ExpectedCounts, HiddenMarkovModel, PackedSequences
from loadquay.operators.skew import balanced_join
from loadquay.scratch import Workspace

_SYMBOL_DTYPE = np.dtype(np.uint16)
# Symbol 0 is the end token, followed by the word classes, then the words with a dedicated symbol.
_END_SYMBOL = 0
_NUM_WORD_CLASSES = 4_096
_CLASS_LETTERS = 3
_MAX_WORD_SYMBOLS = 16_384
_MIN_SYMBOL_COUNT = 5


@dataclass(frozen=True)
class Lexicon:
    """The most frequent ``words`` and their ``counts``; the top ``n_own`` get dedicated symbols."""

    words: pa.Array
    counts: np.ndarray
    n_own: int

    def look_up(self, words: WordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each distinct word's symbol and count (0 if the word is not in the lexicon)."""
        indices = (
            pc.index_in(words.distinct, self.words)
            .fill_null(len(self.words))
            .to_numpy()
        )
        suffixes = pc.utf8_slice_codeunits(
            words.distinct, -_CLASS_LETTERS
        ).dictionary_encode()
        hashes = map(zlib.crc32, suffixes.dictionary.cast(pa.binary()).to_pylist())
        classes = (np.fromiter(hashes, np.int64) % _NUM_WORD_CLASSES)[
            suffixes.indices.to_numpy()
        ]
        symbols = 1 + np.where(
            indices < self.n_own, _NUM_WORD_CLASSES + indices, classes
        )
        return symbols.astype(_SYMBOL_DTYPE), np.append(self.counts, 0)[indices]


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shares[symbol]`` is the sum of a symbol's add-one smoothed word counts."""

    word_counts: DataFrame
    lexicon: Lexicon
    shares: np.ndarray
    states: HiddenMarkovModel
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    n_states: int = 8,
    warm_up_folds: int = 6,
    passes: int = 2,
    lexicon_words: int = 200_000,
    seed: int = 0,
) -> LanguageModel:
    """Train on the full ``text`` of every row, treating null as empty text.

    Early iterations only need to differentiate the hidden states, so the first ``warm_up_folds``
    each read a different fold. They are followed by ``passes`` iterations over the full corpus.
    Tasks hold the counts of ``lexicon_words`` words in memory and the rest are looked up with a
    join, which does not affect scores. Duplicate rows are counted each time. A model trained on
    empty input has an empty vocabulary but still gives every text a finite score.
    """
    texts = docs.select(sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        word_counts = workspace.result(_count_words(texts))
        lexicon = _build_lexicon(word_counts, lexicon_words)
        encoded = workspace.store(_encode_texts(texts, lexicon, warm_up_folds))
        n_texts = encoded.count()
        token_counts, distinct_counts = _compute_symbol_totals(
            word_counts, lexicon, n_texts
        )
        unigram = (token_counts + 1) / (token_counts + 1).sum()
        hmm = HiddenMarkovModel.initial(unigram, n_states, seed)
        folds = [encoded.filter(F.col("fold") == fold) for fold in range(warm_up_folds)]
        for train_df in [*folds, *[encoded] * passes]:
            expected_counts = _compute_expected_counts(train_df, hmm)
            if expected_counts.start.any():
                hmm = HiddenMarkovModel.estimate(expected_counts, unigram)
    smoothed_totals = token_counts + distinct_counts
    smoothed_totals[1 : _NUM_WORD_CLASSES + 1] += 1
    corpus_totals = int(token_counts.sum()), int(distinct_counts.sum())
    return LanguageModel(
        word_counts, lexicon, smoothed_totals, hmm, n_texts, *corpus_totals
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the exact log10 probability of the text under the model, and ``base_score`` is the
    log10 probability under a unigram baseline with add-one smoothing. ``n_known`` counts the tokens
    that were seen in training.

    Null or empty text is scored as just the end token, and long text is not truncated. Duplicate
    rows and rows with a null ``doc_id`` each produce an output row. Other columns are ignored, and
    empty input returns an empty DataFrame.
    """
    texts = docs.select(F.col("doc_id").cast("long"), sanitize_text())
    with Workspace(docs.sparkSession) as workspace:
        scored = _score_texts(texts, model.lexicon, model.shares, model.states)
        scored = workspace.store(
            scored.withColumn("row_no", F.monotonically_increasing_id())
        )
        rare_words = scored.selectExpr("row_no", "explode(rare_words) AS word")
        rare_word_stats = (
            balanced_join(rare_words, model.word_counts, ["word"], "inner")
            .groupBy("row_no")
            .agg(
                F.expr("count(*) AS rare_known"),
                F.expr("sum(log10(count + 1)) AS rare_weight"),
            )
        )
        weight = F.expr("lexicon_weight + coalesce(rare_weight, 0)")
        n_known = F.expr("lexicon_known + coalesce(rare_known, 0)") + int(
            model.n_texts > 0
        )
        log_normalizer = F.col("n_tokens") * F.log10(
            F.lit(model.n_tokens + model.n_distinct + 1)
        )
        return workspace.result(
            scored.join(rare_word_stats, "row_no", "left").select(
                "doc_id",
                "n_tokens",
                n_known.alias("n_known"),
                (weight + F.log10(F.lit(model.n_texts + 1)) - log_normalizer).alias(
                    "base_score"
                ),
                (weight + F.col("symbol_score")).alias("score"),
            )
        )


def _split_lowercase_words(batch: pa.RecordBatch) -> WordBatch:
    return split_words(pc.ascii_lower(batch["text"]))


def _append_end_symbols(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, offsets[1:], _END_SYMBOL), offsets + np.arange(
        len(offsets)
    )


def _count_words(texts: DataFrame) -> DataFrame:
    def count_batch(batch: pa.RecordBatch) -> dict:
        words = _split_lowercase_words(batch)
        return {"word": words.distinct, "count": np.bincount(words.codes)}

    partial_counts = map_batches(texts, count_batch, "word string, count long")
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


def _build_lexicon(word_counts: DataFrame, size: int) -> Lexicon:
    max_words = max(size, _MAX_WORD_SYMBOLS)
    candidates = word_counts.filter(
        F.col("count") >= _find_count_threshold(max_words, word_counts)
    )
    top_words = candidates.orderBy(F.desc("count"), "word").limit(max_words).toArrow()
    counts = top_words["count"].to_numpy()
    n_word_symbols = min(_MAX_WORD_SYMBOLS, int((counts >= _MIN_SYMBOL_COUNT).sum()))
    size = max(size, n_word_symbols)
    return Lexicon(
        top_words["word"][:size].combine_chunks(), counts[:size], n_word_symbols
    )


def _find_count_threshold(n_words: int, word_counts: DataFrame) -> int:
    """Return the largest power-of-two count reached by at least ``n_words`` words, or 1.

    Without this prefilter, every task would send its local top words to the single merge task.
    """
    histogram = (
        word_counts.groupBy(F.expr("length(bin(count)) AS bits")).count().collect()
    )
    for bit_length, bucket_size in sorted(histogram, reverse=True):
        n_words -= bucket_size
        if n_words <= 0:
            return 1 << bit_length - 1
    return 1


def _compute_symbol_totals(
    word_counts: DataFrame, lexicon: Lexicon, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct token counts for each symbol."""
    class_totals = (
        word_counts.groupBy(
            F.expr(
                f"crc32(right(word, {_CLASS_LETTERS})) % {_NUM_WORD_CLASSES} AS class"
            )
        )
        .agg(F.expr("sum(count) AS tokens"), F.expr("count(*) AS words"))
        .collect()
    )
    totals = np.zeros((1 + _NUM_WORD_CLASSES + lexicon.n_own, 2), np.int64)
    totals[_END_SYMBOL] = n_texts, n_texts > 0
    for word_class, n_tokens, n_words in class_totals:
        totals[1 + word_class] = n_tokens, n_words
    for index, word in enumerate(lexicon.words[: lexicon.n_own].to_pylist()):
        word_totals = totals[1 + _NUM_WORD_CLASSES + index] = lexicon.counts[index], 1
        totals[
            1 + zlib.crc32(word[-_CLASS_LETTERS:].encode()) % _NUM_WORD_CLASSES
        ] -= word_totals
    return totals[:, 0], totals[:, 1]


def _encode_texts(texts: DataFrame, lexicon: Lexicon, n_folds: int) -> DataFrame:
    """Encode texts as packed symbols once, to avoid tokenizing them on every training iteration."""

    def encode_batch(batch: pa.RecordBatch) -> dict:
        words = _split_lowercase_words(batch)
        symbols, offsets = _append_end_symbols(
            lexicon.look_up(words)[0][words.codes], words.offsets
        )
        packed = [sequence.tobytes() for sequence in np.split(symbols, offsets[1:-1])]
        return {"fold": batch["fold"], "symbols": packed}

    texts_with_fold = texts.withColumn(
        "fold", F.pmod(F.xxhash64("text"), F.lit(max(n_folds, 1)))
    )
    return map_batches(texts_with_fold, encode_batch, "fold long, symbols binary")


def _compute_expected_counts(
    encoded: DataFrame, hmm: HiddenMarkovModel
) -> ExpectedCounts:
    """Compute expected counts per partition (the E-step) and sum them with a tree aggregation."""
    n_states = len(hmm.start)
    vector_size = (1 + n_states + len(hmm.emission)) * n_states

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(vector_size)
        for batch in batches:
            packed = batch["symbols"].to_pylist()
            offsets = sizes_to_offsets(
                [len(symbols) // _SYMBOL_DTYPE.itemsize for symbols in packed]
            )
            sequences = PackedSequences(
                np.frombuffer(b"".join(packed), _SYMBOL_DTYPE), offsets
            )
            total += hmm.expected_counts(sequences).to_vector()
        if total.any():
            yield pa.record_batch({"counts": [total.tobytes()]})

    partial_counts = (
        encoded.select("symbols").mapInArrow(count_partition, "counts binary").rdd
    )
    total = partial_counts.treeAggregate(
        0.0, lambda acc, row: acc + np.frombuffer(row[0]), np.add, 3
    )
    return ExpectedCounts.from_vector(np.zeros(vector_size) + total, n_states)


def _score_texts(
    texts: DataFrame,
    lexicon: Lexicon,
    smoothed_totals: np.ndarray,
    hmm: HiddenMarkovModel,
) -> DataFrame:
    """Compute partial scores and list the out-of-lexicon words whose counts still need a join."""

    def score_batch(batch: pa.RecordBatch) -> dict:
        words = _split_lowercase_words(batch)
        symbols, counts = lexicon.look_up(words)

        def sum_per_text(word_values: np.ndarray) -> np.ndarray:
            return sum_segments(word_values[words.codes], words.offsets)

        sequences = PackedSequences(
            *_append_end_symbols(symbols[words.codes], words.offsets)
        )
        is_rare = (counts == 0)[words.codes]
        rare_offsets = sizes_to_offsets(is_rare)[words.offsets]
        rare_words = words.distinct.take(words.codes[is_rare])
        log_likelihoods = hmm.log10_likelihoods(sequences)
        return {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(sequences.offsets),
            "lexicon_known": np.diff(words.offsets - rare_offsets),
            "lexicon_weight": sum_per_text(np.log10(counts + 1)),
            "symbol_score": log_likelihoods
            - sum_per_text(np.log10(smoothed_totals[symbols])),
            "rare_words": pa.ListArray.from_arrays(
                rare_offsets.astype(np.int32), rare_words
            ),
        }

    return map_batches(
        texts,
        score_batch,
        "doc_id long, n_tokens long, lexicon_known long, lexicon_weight double, "
        "symbol_score double, rare_words array<string>",
    )
