"""Toxicity scoring with a fastText-style classifier over subword embeddings.

Each word is split into character n-grams, and each n-gram is hashed to a row of an embedding table.
A text is represented by the mean of its n-gram embeddings and scored by a linear softmax layer. The
embeddings and the softmax layer are trained jointly. An unseen misspelling shares most of its
n-grams with the original word, so it gets a similar vector. See Joulin et al., "Bag of Tricks for
Efficient Text Classification", and Bojanowski et al., "Enriching Word Vectors with Subword
Information" (both 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadquay.llm.batches import (
    limit_arrow_batch_size,
    sizes_to_offsets,
    find_run_starts,
    sum_segments,
    split_words,
    sanitize_text,
)

_BUCKET_BITS = 21
_NGRAM_SIZES = np.arange(3, 7)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Cap term frequency at 1, plus 1 per this many words, so keyword stuffing cannot mask toxicity.
_WORDS_PER_REPEAT = 200
# Zero vectors added to every mean, so one spurious n-gram cannot dominate a very short text.
_PADDING_NGRAMS = 1_000
# Process words, embeddings and texts in blocks to keep temporary arrays small.
_BLOCK_SIZE = 30_000
_TEXTS_PER_BLOCK = 500


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    The training sample is collected to the driver and capped at ``rows_per_class`` texts and
    ``bytes_per_class`` bytes per label. ``sparsity`` is the L1 regularization strength, which keeps
    the embeddings of spurious n-grams at zero.
    """

    rows_per_class: int = 4_000
    bytes_per_class: int = 12 << 20
    dimensions: int = 8
    steps: int = 100
    learning_rate: float = 0.3
    sparsity: float = 2e-4
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained model: nonzero ``embeddings``, their n-gram ``buckets``, and the softmax layer."""

    buckets: np.ndarray
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        margins = np.zeros(1 << _BUCKET_BITS, np.float32)
        margins[self.buckets] = self.embeddings @ _compute_margin(self.output)
        return _softmax(_SubwordBags(texts).means(margins) + _compute_margin(self.bias))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model to predict ``labels.toxic`` from ``docs.text``, joined on ``doc_id``.

    Labels other than 0 and 1 and labels without a matching document are ignored. Conflicting labels
    resolve to toxic, and duplicate ``doc_id`` rows resolve to the lexicographically greatest text.
    If either class is missing, the model predicts a constant score, which is below 0.5 unless all
    examples are toxic.
    """
    labeled = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    ).join(docs.select("doc_id"), "doc_id", "semi")
    sample_order = F.xxhash64("doc_id", F.lit(config.seed))
    non_toxic, toxic = (
        labeled.filter(F.col("toxic") == label)
        .orderBy(sample_order)
        .limit(config.rows_per_class)
        for label in (0, 1)
    )
    class_window = Window.partitionBy("toxic").orderBy(sample_order)
    cumulative_bytes = F.sum(F.octet_length("text")).over(class_window)
    sample = (
        docs.select("doc_id", "text")
        .join(F.broadcast(non_toxic.union(toxic)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max(sanitize_text()).alias("text"))
        .filter(F.octet_length("text") <= config.bytes_per_class)
        .withColumn("fits", cumulative_bytes <= config.bytes_per_class)
        .filter("fits")
        .toArrow()
        .sort_by("doc_id")
    )
    return train(sample["text"].combine_chunks(), sample["toxic"].to_numpy(), config)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score between 0 and 1, computed from each row's full ``text``.

    Null, empty and blank texts map to the zero vector, so their score depends only on the bias.
    Rows are scored independently: duplicates are preserved and empty input produces empty output.
    Other columns pass through, including nulls, but an existing ``toxicity`` column is overwritten.
    """
    limit_arrow_batch_size(docs.sparkSession)
    score_udf = F.arrow_udf(
        lambda texts: pa.array(model.probabilities(texts)), "double"
    )
    return docs.withColumn("toxicity", score_udf(sanitize_text()))


def train(
    texts: pa.Array, labels: np.ndarray, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Jointly train the embeddings and the softmax layer with full-batch Adam."""
    class_counts = np.bincount(labels, minlength=2)
    output = np.random.default_rng(config.seed).standard_normal(
        (config.dimensions, 2), "f"
    )
    if not class_counts.all():
        empty_embeddings = np.zeros((0, config.dimensions))
        return ToxicityModel(
            np.zeros(0, int), empty_embeddings, output, np.log(class_counts + [1, 0.5])
        )

    bags = _SubwordBags(texts)
    buckets = bags.renumber_ngrams()
    embeddings = np.zeros((len(buckets), config.dimensions), "f")
    bias = np.zeros(2, "f")
    # Weight both classes equally, since the sampling limits may not have balanced them.
    weights = 0.5 / class_counts[labels]
    optimizers = [_Adam(values, config) for values in (embeddings, output, bias)]
    class_signs = np.array([-1, 1], "f")
    for _ in range(config.steps):
        # Mean pooling commutes with the linear layer, so only one scalar per n-gram is averaged.
        direction = _compute_margin(output)
        errors = (
            _softmax(bags.means(embeddings @ direction) + _compute_margin(bias))
            - labels
        ) * weights
        ngram_grads = bags.spread(errors, len(buckets)).astype("f")
        penalty = config.sparsity / len(labels) * np.abs(direction)
        optimizers[1].step(np.outer(ngram_grads @ embeddings, class_signs))
        optimizers[0].step(np.outer(ngram_grads, direction), penalty)
        optimizers[2].step(errors.sum() * class_signs)
    is_nonzero = embeddings.any(axis=1)
    return ToxicityModel(buckets[is_nonzero], embeddings[is_nonzero], output, bias)


class _SubwordBags:
    """N-gram features for a batch, as two sparse mappings: text to words and word to n-grams."""

    def __init__(self, texts: pa.Array) -> None:
        words = split_words(texts)
        words = words.respelled(
            pc.utf8_trim(pc.utf8_lower(words.distinct), string.punctuation)
        )
        # Release the tokenization buffers, which Arrow's memory pool would otherwise retain.
        pa.default_memory_pool().release_unused()
        starts = range(0, max(len(words.distinct), 1), _BLOCK_SIZE)
        self.blocks = {
            start: _hash_ngrams(words.distinct[start:][:_BLOCK_SIZE])
            for start in starts
        }
        ngram_counts = np.concatenate(
            [np.diff(offsets) for _, offsets in self.blocks.values()]
        )

        starts = range(0, len(texts), _TEXTS_PER_BLOCK)
        offsets = (words.offsets[start:][: _TEXTS_PER_BLOCK + 1] for start in starts)
        weight_blocks = (
            _compute_word_weights(words.codes, block, ngram_counts) for block in offsets
        )
        self.words, self.shares, words_per_text = map(
            np.concatenate, zip(*weight_blocks)
        )
        self.word_offsets = sizes_to_offsets(words_per_text)

    def renumber_ngrams(self) -> np.ndarray:
        """Remap used buckets to contiguous IDs from 0 and return the original bucket of each ID."""
        in_use = np.zeros(1 << _BUCKET_BITS, bool)
        for ngrams, _ in self.blocks.values():
            in_use[ngrams] = True
        dense_ids = in_use.cumsum(dtype=np.int32) - 1
        for ngrams, _ in self.blocks.values():
            ngrams[:] = dense_ids[ngrams]
        return np.flatnonzero(in_use)

    def means(self, ngram_values: np.ndarray) -> np.ndarray:
        """Average ``ngram_values`` over the n-grams of each text."""
        sums = (
            sum_segments(ngram_values.take(ngrams), offsets)
            for ngrams, offsets in self.blocks.values()
        )
        word_sums = np.concatenate(list(sums), dtype="f")
        return sum_segments(word_sums.take(self.words) * self.shares, self.word_offsets)

    def spread(self, text_grads: np.ndarray, n_buckets: int) -> np.ndarray:
        """Backpropagate per-text gradients to the n-grams using the transpose of :meth:`means`."""
        text_word_grads = np.repeat(text_grads, np.diff(self.word_offsets))
        text_word_grads *= self.shares
        word_grads = np.bincount(self.words, text_word_grads)
        ngram_grads = np.zeros(n_buckets)
        for start, (ngrams, offsets) in self.blocks.items():
            word_ngram_grads = np.repeat(
                word_grads[start:][:_BLOCK_SIZE], np.diff(offsets)
            )
            ngram_grads += np.bincount(ngrams, word_ngram_grads, n_buckets)
        return ngram_grads


class _Adam:
    """In-place Adam optimizer for one array, with an optional proximal step for L1 regularization.

    The learning rate decays linearly to zero over the second half of training, so the final step
    cannot overshoot.
    """

    def __init__(self, values: np.ndarray, config: TrainingConfig) -> None:
        self.values = values
        self.training = config
        self.steps = 0
        self.mean = np.zeros_like(values)
        self.square = np.zeros_like(values)

    def step(self, gradient: np.ndarray, penalty: np.ndarray | float = 0.0) -> None:
        self.steps += 1
        lr = self.training.learning_rate * min(
            1, 2 - 2 * self.steps / self.training.steps
        )
        arrays = self.values, self.mean, self.square, gradient
        for start in range(0, len(gradient), _BLOCK_SIZE):
            values, exp_avg, exp_avg_sq, grad = (
                array[start:][:_BLOCK_SIZE] for array in arrays
            )
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.02 * (grad * grad - exp_avg_sq)
            step_sizes = lr / (np.sqrt(exp_avg_sq / (1 - 0.98**self.steps)) + 1e-7)
            values -= step_sizes * exp_avg / (1 - 0.9**self.steps)
            values -= np.clip(values, -step_sizes * penalty, step_sizes * penalty)


def _compute_word_weights(
    codes: np.ndarray, offsets: np.ndarray, ngram_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct word IDs, their n-gram weights, and its distinct word count."""
    lengths = np.diff(offsets)
    pairs = (
        np.repeat(np.arange(len(lengths)) << 32, lengths)
        | codes[offsets[0] : offsets[-1]]
    )
    pairs.sort()
    starts = find_run_starts(pairs)
    rows = pairs[starts] >> 32
    word_ids = pairs[starts] & 0xFFFFFFFF
    words_per_text = np.bincount(rows, minlength=len(lengths))
    counts = np.minimum(
        np.diff(starts, append=len(pairs)), 1 + lengths[rows] // _WORDS_PER_REPEAT
    )
    ngram_totals = sum_segments(
        counts * ngram_counts[word_ids], sizes_to_offsets(words_per_text)
    )
    return (
        word_ids,
        (counts / (ngram_totals + _PADDING_NGRAMS)[rows]).astype("f"),
        words_per_text,
    )


def _hash_ngrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets for the n-grams of each ``<word>``, and the per-word offsets."""
    joined = "".join(f"<{word}>" for word in words.to_numpy(zero_copy_only=False))
    code_points = np.frombuffer(
        (joined + " " * _NGRAM_SIZES[-1]).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(words).to_numpy() + 2
    hashes = np.zeros(len(joined), np.uint32)
    buckets = []
    for size in range(1, _NGRAM_SIZES[-1] + 1):
        hashes = (
            (hashes ^ hashes >> 15) + code_points[size - 1 :][: len(joined)]
        ) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            buckets.append(hashes >> 32 - _BUCKET_BITS)
    remaining = np.repeat(sizes_to_offsets(lengths)[1:], lengths) - np.arange(
        len(joined)
    )
    counts = np.maximum(lengths[:, None] - _NGRAM_SIZES + 1, 0).sum(axis=1)
    return np.stack(buckets, axis=1)[
        remaining[:, None] >= _NGRAM_SIZES
    ], sizes_to_offsets(counts)


def _compute_margin(class_values: np.ndarray) -> np.ndarray:
    return class_values[..., 1] - class_values[..., 0]


def _softmax(margins: np.ndarray) -> np.ndarray:
    """Return the positive-class probability of a two-class softmax, given the logit difference."""
    return 0.5 + 0.5 * np.tanh(margins / 2)
