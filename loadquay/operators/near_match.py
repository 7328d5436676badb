"""Fuzzy matching of names to known names within one edit, without pairwise comparison.

A single edit leaves either the prefix or the suffix of a name unchanged. That half serves as the
blocking key for the shuffle, giving at most six rows per name regardless of its length.

Two strings are one edit apart only if deleting at most one character from each makes them equal.
Each task therefore indexes the names in its blocks by these variants and probes that index.
Variants are shuffled only for oversized blocks, so a cluster of similar names neither overloads one
task nor produces all of its pairs, and no neighbour is missed.

A variant is identified by a 128-bit hash that sums one term per character and position. Prefix and
suffix sums then give the hashes of all deletions in time linear in the length of the name.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.operators.joins import union_all
from loadquay.operators.skew import balanced_join, get_shuffle_partitions
from loadquay.scratch import materialize

# Pickle the array helpers by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Blocks are grouped into buckets of about this size; a task processes one bucket at a time.
_CHARACTERS_PER_BUCKET = 200_000
_CROWDED_BLOCK_CHARACTERS = 1_000_000
_SAMPLED_NAMES_PER_OVERSIZED_BLOCK = 50
_SIZE_EXPR = "length(name) + 1"
# Replace long names with a digest so the size of the variant shuffle stays linear in name length.
_NAME_KEY = "IF(octet_length(name) < 64, name, sha2(name, 256))"
# Outside the Unicode range. The next two code points label the two halves of a name.
_WILDCARD_CODE_POINT = sys.maxunicode + 1
_EDIT_TYPES = ("same", "replaced", "dropped", "added", "swapped")
_VARIANT_SCHEMA = (
    "high long, low long, is_known boolean, edit byte, place int, opens_run boolean, "
    "code_point int, name_key string"
)
_NEIGHBOUR_SCHEMA = (
    "name string, edit string, place int, candidates long, suggestion string"
)


def find_near_neighbours(
    names: DataFrame, known: DataFrame, swaps: bool = False
) -> DataFrame:
    """Return the known names within one edit of each name, grouped by edit type and position.

    Both inputs must have a ``name`` column of distinct values. The result has ``name``, ``edit``
    (``replaced``, ``dropped``, ``added``, or ``swapped`` if ``swaps`` enables adjacent
    transpositions), ``place`` (the edit position), ``candidates`` (the group size) and
    ``suggestion`` (the lexicographically smallest candidate). A name with an exact match also gets
    a ``same`` group and is counted among its own ``replaced`` candidates.
    """
    return _find_neighbours(names, known, swaps, grouped=True, own_replacements=True)


def find_near_pairs(
    names: DataFrame,
    known: DataFrame,
    swaps: bool = False,
    own_replacements: bool = True,
) -> DataFrame:
    """Like :func:`find_near_neighbours`, but return one row per candidate, as ``suggestion``.

    A name has at most two rows per position and letter of the alphabet. If ``own_replacements`` is
    false, a known name is paired with itself only once, as ``same``.
    """
    pairs = _find_neighbours(
        names, known, swaps, grouped=False, own_replacements=own_replacements
    )
    return pairs.drop("candidates")


def _find_neighbours(
    names: DataFrame,
    known: DataFrame,
    swaps: bool,
    grouped: bool,
    own_replacements: bool,
) -> DataFrame:
    def match_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.concat_batches(list(batches))
        variants = pa.concat_tables(_generate_variants(bucket, swaps))
        yield from _match_variants(bucket["name"], variants, grouped, own_replacements)

    def explode_variants(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for variants in _generate_variants(batch, swaps):
                keyed = variants.append_column(
                    "name_key", batch["name_key"].take(variants["row"])
                )
                yield from keyed.drop_columns("row").to_batches()

    def match_variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = pa.concat_batches(list(batches))
        variants = pa.table(bucket).append_column("row", [np.arange(len(bucket))])
        yield from _match_variants(
            bucket["name_key"], variants, grouped, own_replacements
        )

    names, known = _filter_by_length(names, known)
    blocks = _assign_blocks(names, is_known=False).union(
        _assign_blocks(known, is_known=True)
    )
    oversized = materialize(_find_oversized_blocks(blocks))
    total_chars = blocks.selectExpr(f"coalesce(sum({_SIZE_EXPR}), 0)").first()[0]
    oversized_chars = oversized.selectExpr("sum(characters)").first()[0]
    if not oversized_chars:
        return _match_by_bucket(blocks, "block", total_chars, match_blocks)

    regular, skewed = (
        balanced_join(blocks, oversized, ["block"], how) for how in ("anti", "semi")
    )
    variants = (
        skewed.repartition(get_shuffle_partitions(names.sparkSession), "name")
        .withColumn("name_key", F.expr(_NAME_KEY))
        .mapInArrow(explode_variants, _VARIANT_SCHEMA)
    )
    matches = (
        materialize(_match_by_bucket(variants, "low", oversized_chars, match_variants))
        .withColumnsRenamed({"name": "name_key", "suggestion": "known_key"})
        .join(names.selectExpr("name", f"{_NAME_KEY} AS name_key"), "name_key")
        .join(
            known.selectExpr("name AS suggestion", f"{_NAME_KEY} AS known_key"),
            "known_key",
        )
        .drop("name_key", "known_key")
    )
    return _match_by_bucket(regular, "block", total_chars, match_blocks).unionByName(
        matches
    )


def _filter_by_length(
    names: DataFrame, known: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Drop names that are at least two characters longer than every name on the other side.

    They cannot match, and generating variants for a very long outlier would be expensive.
    """
    max_lengths = [
        side.selectExpr("max(length(name)) AS longest") for side in (names, known)
    ]
    limit = (
        union_all(max_lengths).selectExpr("coalesce(min(longest), 0) + 1").first()[0]
    )
    return names.filter(f"length(name) <= {limit}"), known.filter(
        f"length(name) <= {limit}"
    )


def _assign_blocks(names: DataFrame, is_known: bool) -> DataFrame:
    """Emit a blocking key per name, edited half and length difference from a known name.

    The unchanged suffix starts one character later because a transposition can span the midpoint.
    """
    length = "(length(name) - surplus)"
    affix = f"IF(in_tail, left(name, int({length} DIV 2)), right(name, int(({length} - 1) DIV 2)))"
    return (
        names.select("name", F.lit(is_known).alias("is_known"))
        .withColumn("surplus", F.explode(F.lit([0] if is_known else [-1, 0, 1])))
        .withColumn("in_tail", F.explode(F.lit([False, True])))
        .withColumn("block", F.expr(f"xxhash64({length}, in_tail, {affix})"))
    )


def _find_oversized_blocks(df: DataFrame) -> DataFrame:
    """Return each ``block`` too large for one task, with its estimated size in ``characters``.

    Sampling only affects partitioning: the matches are the same whichever blocks are reported.
    """
    step = _CROWDED_BLOCK_CHARACTERS // _SAMPLED_NAMES_PER_OVERSIZED_BLOCK
    return (
        df.filter(f"pmod(xxhash64(name), {step}) < {_SIZE_EXPR}")
        .groupBy("block")
        .agg(F.expr(f"sum(greatest({_SIZE_EXPR}, {step})) AS characters"))
        .filter(f"characters > {_CROWDED_BLOCK_CHARACTERS}")
    )


def _match_by_bucket(
    df: DataFrame, key: str, total_chars: int, match: Callable
) -> DataFrame:
    """Bucket rows by the hash column ``key`` and find the neighbours within each bucket."""
    bucket = F.pmod(key, F.lit(total_chars // _CHARACTERS_PER_BUCKET + 1))
    bucketed = df.withColumn("bucket", bucket).drop("block")
    # Repartition explicitly: Spark sizes tasks by their input, which greatly understates this work.
    repartitioned = bucketed.repartition(
        get_shuffle_partitions(df.sparkSession), "bucket"
    )
    return repartitioned.groupBy("bucket").applyInArrow(match, _NEIGHBOUR_SCHEMA)


def _generate_variants(batch: pa.RecordBatch, swaps: bool) -> Iterator[pa.Table]:
    """Yield probes for input names and index entries for known names, for edits in their half."""
    for chunk in _slice_by_size(_name_sizes(batch["name"])):
        yield _generate_slice_variants(batch[chunk], chunk.start, swaps)


def _generate_slice_variants(
    batch: pa.RecordBatch, row_offset: int, swaps: bool
) -> pa.Table:
    # Prefix each name with a placeholder at position 0, which represents the whole name.
    text = "".join(f" {name}" for name in batch["name"].to_pylist())
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    sizes = _name_sizes(batch["name"])
    row = np.repeat(np.arange(len(batch)), sizes)
    last = (sizes.cumsum() - 1)[row]
    first = last - sizes[row] + 1
    positions = np.arange(len(code_points)) - first
    char_hashes = _positional_hashes(code_points, positions)
    sums = char_hashes.cumsum(axis=1)
    shifted_sums = _positional_hashes(code_points, positions - 1).cumsum(axis=1)
    # Any deletion within a run of identical characters gives the same string, so use the first.
    is_run_start = (positions <= 1) | (code_points != np.roll(code_points, 1))
    is_known, length_diff, in_tail = (
        np.asarray(batch[column])[row] for column in ("is_known", "surplus", "in_tail")
    )
    in_half = (positions > 0) & (
        (positions > (last - first - length_diff) // 2) == in_tail
    )

    def hash_name(idx: np.ndarray) -> np.ndarray:
        return sums[:, last[idx]] - sums[:, first[idx]]

    def hash_deletion(idx: np.ndarray) -> np.ndarray:
        return (
            sums[:, idx - 1]
            - sums[:, first[idx]]
            + shifted_sums[:, last[idx]]
            - shifted_sums[:, idx]
        )

    def hash_substitution(idx: np.ndarray) -> np.ndarray:
        return (
            hash_name(idx)
            - char_hashes[:, idx]
            + _positional_hashes(
                np.full(len(idx), _WILDCARD_CODE_POINT), positions[idx]
            )
        )

    def hash_transposition(idx: np.ndarray) -> np.ndarray:
        swapped_hashes = _positional_hashes(
            code_points[idx + 1], positions[idx]
        ) + _positional_hashes(code_points[idx], positions[idx] + 1)
        return (
            hash_name(idx)
            - char_hashes[:, idx]
            - char_hashes[:, idx + 1]
            + swapped_hashes
        )

    def build_variants(edit: str, hash_fn: Callable, mask: np.ndarray) -> pa.Table:
        idx = np.flatnonzero(mask)
        # An extra hash term distinguishes the halves and known-name lengths that share a bucket.
        label = _positional_hashes(
            _WILDCARD_CODE_POINT + 1 + in_tail[idx], sizes[row[idx]] - length_diff[idx]
        )
        high, low = hash_fn(idx) + label
        return pa.table(
            {
                "high": high,
                "low": low,
                "is_known": is_known[idx],
                "edit": np.full(len(idx), _EDIT_TYPES.index(edit), np.int8),
                "place": positions[idx].astype(np.int32),
                "opens_run": is_run_start[idx],
                "code_point": code_points[idx].astype(np.int32),
                "row": row_offset + row[idx],
            }
        )

    is_whole_name = positions == 0
    is_same_length = ~is_known & (length_diff == 0)
    can_swap = (
        (positions < last - first) & (code_points != np.roll(code_points, -1)) & swaps
    )
    probes = [
        build_variants("same", hash_name, is_same_length & is_whole_name & ~in_tail),
        build_variants("replaced", hash_substitution, is_same_length & in_half),
        build_variants("dropped", hash_name, (length_diff == -1) & is_whole_name),
        build_variants(
            "added", hash_deletion, (length_diff == 1) & in_half & is_run_start
        ),
        build_variants(
            "swapped", hash_transposition, is_same_length & in_half & can_swap
        ),
    ]
    index_entries = [
        build_variants("same", hash_name, is_known & is_whole_name),
        build_variants("replaced", hash_substitution, is_known & in_half),
        build_variants("dropped", hash_deletion, is_known & in_half & is_run_start),
    ]
    return pa.concat_tables([*probes, *index_entries])


def _aggregate_variants(listed: pa.Table) -> pa.Table:
    """Count the known names per variant, keeping the smallest by their one differing character."""
    keys = ["high", "low", "place", "opens_run"]
    aggs = {"row": "first", "code_point": "first", "candidates": "sum"}
    groups = listed.sort_by("code_point").group_by(keys, use_threads=False)
    aggregated = groups.aggregate(list(aggs.items()))
    return aggregated.rename_columns(
        {f"{column}_{agg}": column for column, agg in aggs.items()}
    )


def _match_variants(
    names: pa.Array, variants: pa.Table, grouped: bool, own_replacements: bool
) -> Iterator[pa.RecordBatch]:
    """Join probe variants to known-name variants on their hash, in batches of bounded size."""
    probes = variants.filter(pc.invert(variants["is_known"]))
    entries = variants.filter(variants["is_known"])
    if not (len(probes) and len(entries)):
        return
    entries = entries.append_column("candidates", [np.ones(len(entries), np.int64)])
    if grouped:
        entries = _aggregate_variants(entries)
    probe, entry = (
        {column: table[column].to_numpy() for column in table.column_names}
        for table in (probes.sort_by("high"), entries.sort_by("high"))
    )
    ends = entry["high"].searchsorted(probe["high"], "right")
    counts = ends - entry["high"].searchsorted(probe["high"], "left")
    for chunk in _slice_by_size(counts * _name_sizes(names)[probe["row"]]):
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        right = np.arange(len(left)) + np.repeat(
            ends[chunk] - counts[chunk].cumsum(), counts[chunk]
        )
        is_match = probe["low"][left] == entry["low"][right]
        if not own_replacements:
            char_differs = probe["code_point"][left] != entry["code_point"][right]
            is_match &= char_differs | (
                probe["edit"][left] != _EDIT_TYPES.index("replaced")
            )
        if is_match.any():
            left, right = left[is_match], right[is_match]
            yield pa.record_batch(
                {
                    "name": names.take(probe["row"][left]),
                    "edit": pa.array(_EDIT_TYPES, names.type).take(probe["edit"][left]),
                    "place": np.maximum(probe["place"][left], entry["place"][right]),
                    "candidates": entry["candidates"][right],
                    "suggestion": names.take(entry["row"][right]),
                }
            )


def _positional_hashes(code_points: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each code point and its position into two 64-bit words using SplitMix64 mixing."""
    seeds = (positions << 22 | code_points << 1 | np.arange(2)[:, None]).astype(
        np.uint64
    )
    mixed = seeds * 0x9E3779B97F4A7C15
    mixed = (mixed ^ mixed >> 30) * 0xBF58476D1CE4E5B9
    mixed = (mixed ^ mixed >> 27) * 0x94D049BB133111EB
    return (mixed ^ mixed >> 31).view(np.int64) * (positions > 0)


def _name_sizes(names: pa.Array) -> np.ndarray:
    return pc.utf8_length(names).to_numpy().astype(np.int64) + 1


def _slice_by_size(sizes: np.ndarray) -> Iterator[slice]:
    """Split items with the given character counts into contiguous slices of about one bucket."""
    _, starts = np.unique(sizes.cumsum() // _CHARACTERS_PER_BUCKET, return_index=True)
    return map(slice, starts.tolist(), [*starts[1:].tolist(), len(sizes)])
