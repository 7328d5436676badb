"""Build word shingle sets and count the shingles exclusive to each set.

Both steps process every shingle in the corpus, so they operate on packed arrays instead of rows.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from loadquay.llm.batches import map_batches, find_run_starts, split_words
from loadquay.operators.skew import get_shuffle_partitions

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ENTRIES_PER_SHARD = 2_000_000
# Sentinel owner key for shingles that appear in more than one set.
_SHARED_OWNER = 0
_BLOCK_SCHEMA = "shard long, keys binary, values binary"


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    ASCII letters are lowercased. A text with fewer than ``width`` words yields a single shingle,
    and a text with no words yields none.
    """
    words = split_words(pc.ascii_lower(texts))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    window_hashes = _hash_windows(hashes, width)
    shingle_sets = []
    for start, end in pairwise(words.offsets.tolist()):
        if end - start >= width:
            sorted_hashes = np.sort(window_hashes[start : end - width + 1])
            shingle_sets.append(sorted_hashes[find_run_starts(sorted_hashes)])
        else:
            shingle_sets.append(_hash_windows(hashes[start:end], max(end - start, 1)))
    return shingle_sets


def set_id(shingles: np.ndarray) -> bytes:
    """Return the 128-bit digest that identifies a set of shingles."""
    return xxhash.xxh3_128_digest(shingles)


def compute_owner_keys(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return the 64-bit digests that :func:`count_exclusive_shingles` uses as owner keys."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, shingle_sets), np.uint64).view(
        np.int64
    )


def count_exclusive_shingles(
    texts: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return ``(owner, private)``, a lower bound on the number of shingles exclusive to each set.

    Only shingles with a negative hash are sampled, and hashes are truncated to 32 bits for the
    shuffle. Both can only undercount, so a set is never incorrectly treated as dissimilar to all
    others. Shingles are deduplicated within each batch before the shuffle.
    """
    n_entries = total_shingles // 2
    n_shards = max(
        get_shuffle_partitions(texts.sparkSession), -(-n_entries // _ENTRIES_PER_SHARD)
    )

    def partition_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], width)
        samples = [shingles[: shingles.searchsorted(0)] for shingles in shingle_sets]
        owners = np.repeat(
            compute_owner_keys(shingle_sets), [len(sample) for sample in samples]
        )
        shingles, owners = _deduplicate_shingles(np.concatenate(samples), owners)
        return _pack_blocks(
            (shingles >> 32) % n_shards, shingles.astype(np.uint32), owners
        )

    def count_in_shard(blocks: pa.Table) -> pa.Table:
        _, owners = _deduplicate_shingles(*_unpack_blocks(blocks, np.uint32, np.int64))
        owners, counts = np.unique(owners[owners != _SHARED_OWNER], return_counts=True)
        return pa.table(
            _pack_blocks(owners % n_shards, owners, counts.astype(np.uint32))
        )

    def sum_partial_counts(blocks: pa.Table) -> pa.Table:
        owners, counts = _unpack_blocks(blocks, np.int64, np.uint32)
        owners, inverse = np.unique(owners, return_inverse=True)
        return pa.table(
            {"owner": owners, "private": np.bincount(inverse, counts).astype(np.int64)}
        )

    return (
        map_batches(texts.select("text"), partition_shingles, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(count_in_shard, _BLOCK_SCHEMA)
        .groupBy("shard")
        .applyInArrow(sum_partial_counts, "owner long, private long")
    )


def _hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    n_windows = max(len(hashes) - width + 1, 0)
    window_hashes = np.zeros(n_windows, np.uint64)
    for offset in range(width):
        window_hashes += hashes[offset : offset + n_windows]
        window_hashes *= _HASH_MULTIPLIER
        window_hashes ^= window_hashes >> np.uint64(32)
    return window_hashes.view(np.int64)


def _deduplicate_shingles(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate shingles, preserving order and marking those with multiple owners as shared."""
    order = np.argsort(shingles)
    starts = find_run_starts(shingles[order])
    sorted_owners = owners[order]
    is_shared = np.minimum.reduceat(sorted_owners, starts) != np.maximum.reduceat(
        sorted_owners, starts
    )
    resolved_owners = owners.copy()
    resolved_owners[order[starts[is_shared]]] = _SHARED_OWNER
    keep_mask = np.zeros(len(shingles), bool)
    keep_mask[order[starts]] = True
    return shingles[keep_mask], resolved_owners[keep_mask]


def _pack_blocks(shards: np.ndarray, keys: np.ndarray, values: np.ndarray) -> dict:
    """Pack entries into one row per shard."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(shards[order])
    shard_indices = np.split(order, starts)[1:]
    return {
        "shard": shards[order[starts]],
        "keys": pa.array(
            [keys[indices].tobytes() for indices in shard_indices], pa.binary()
        ),
        "values": pa.array(
            [values[indices].tobytes() for indices in shard_indices], pa.binary()
        ),
    }


def _unpack_blocks(
    blocks: pa.Table, key_type: type, value_type: type
) -> tuple[np.ndarray, np.ndarray]:
    keys, values = (b"".join(blocks[name].to_pylist()) for name in ("keys", "values"))
    return np.frombuffer(keys, key_type), np.frombuffer(values, value_type)
