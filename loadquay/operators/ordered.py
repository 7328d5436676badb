"""Skew-resistant operators that process the rows of each key in order.

A window function sends all rows of a key to one task. Here that happens only for non-skewed keys.
The rows of hot keys are range-partitioned into evenly sized blocks, the same window runs within
each block, and a summary with one row per key and block propagates state across blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from loadquay.names import quoted
from loadquay.operators.joins import union_all
from loadquay.operators.skew import build_hot_key_predicate, get_shuffle_partitions
from loadquay.scratch import checkpoint

_BLOCK_COLUMN = "_block"


def assign_range_blocks(df: DataFrame, key: str, order_by: Sequence[str]) -> DataFrame:
    """Range-partition rows by ``key`` and ``order_by``, adding the partition ID as ``_block``."""
    # The input partition ID is the last sort column, so even identical rows can be split up.
    # Range bounds are sampled; the checkpoint ensures every consumer sees the same blocks.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    return checkpoint(
        df.withColumn(_BLOCK_COLUMN, F.spark_partition_id())
        .repartitionByRange(num_partitions, key, *order_by, _BLOCK_COLUMN)
        .withColumn(_BLOCK_COLUMN, F.spark_partition_id())
    ).repartitionById(num_partitions, _BLOCK_COLUMN)


def add_row_number(
    df: DataFrame, key: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each key in ``order_by`` order."""

    def number_rows(subset: DataFrame, window: WindowSpec) -> DataFrame:
        return subset.withColumn(output_col, F.row_number().over(window).cast("bigint"))

    def add_block_offsets(blocks: DataFrame, block_window: WindowSpec) -> DataFrame:
        sizes = blocks.groupBy(key, _BLOCK_COLUMN).agg(F.expr("count(*) AS _rows"))
        offset = F.sum("_rows").over(block_window) - F.col("_rows")
        joined = _join_block_summary(
            blocks, sizes.select(key, _BLOCK_COLUMN, offset.alias("_offset")), key
        )
        return joined.withColumn(output_col, F.col(output_col) + F.col("_offset"))

    return _apply_ordered_by_key(df, key, order_by, number_rows, add_block_offsets)


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: str,
    time_col: str,
    order_by: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Add ``value_cols`` from the latest matching right row at or before each left ``time_col``.

    The first column of ``order_by`` is the right row's timestamp, and the others break ties.
    Unmatched rows get nulls, and null keys never match. Both sides are unioned into one timeline
    per key, so no candidate row pairs are generated.
    """
    versions = right.dropna(subset=[on, order_by[0]]).select(
        on,
        F.col(order_by[0]).alias("_time"),
        F.expr("false AS _is_probe"),
        F.struct(*dict.fromkeys([*order_by[1:], *value_cols])).alias("_version"),
    )
    probes = left.withColumns({"_time": F.col(time_col), "_is_probe": F.lit(True)})

    def forward_fill(subset: DataFrame, window: WindowSpec) -> DataFrame:
        frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return subset.withColumn(
            "_current", F.last("_version", ignorenulls=True).over(frame)
        )

    def fill_across_blocks(blocks: DataFrame, block_window: WindowSpec) -> DataFrame:
        last_versions = blocks.groupBy(on, _BLOCK_COLUMN).agg(
            F.expr(
                "max(IF(_is_probe, NULL, struct(_time, _version)))._version AS _tail"
            )
        )
        preceding_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        prev_version = (
            F.last("_tail", ignorenulls=True).over(preceding_blocks).alias("_carried")
        )
        joined = _join_block_summary(
            blocks, last_versions.select(on, _BLOCK_COLUMN, prev_version), on
        )
        return joined.withColumn("_current", F.coalesce("_current", "_carried"))

    timeline = union_all([probes, versions])
    matched = _apply_ordered_by_key(
        timeline,
        on,
        ["_time", "_is_probe", "_version"],
        forward_fill,
        fill_across_blocks,
    )
    left_cols = [quoted(name) for name in left.columns if name not in value_cols]
    return matched.filter("_is_probe").select(
        *left_cols, *(f"_current.{name}" for name in value_cols)
    )


def compute_value_periods(
    df: DataFrame, key: str, value_col: str, order_by: Sequence[str]
) -> DataFrame:
    """Collapse each key's consecutive rows with the same ``value_col`` into one validity period.

    The ``order_by`` columns must identify a row, and the first is the timestamp. The result has
    ``key``, ``version_no`` (1-based), ``value_col``, ``valid_from``, ``valid_to`` (the start of the
    next period, or null) and ``entries``, the number of rows in the period.
    """
    time_col = order_by[0]

    def build_periods(subset: DataFrame, window: WindowSpec) -> DataFrame:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        # Wrap the value in a struct to distinguish a null value from a missing previous row.
        value_struct = F.struct(value_col)
        flagged = subset.withColumns(
            {
                "_place": F.row_number().over(window),
                "_end": F.count("*").over(full_frame) + 1,
                "_repeats": value_struct.eqNullSafe(F.lag(value_struct).over(window)),
            }
        )
        next_position = F.coalesce(F.lead("_place").over(window), "_end")
        return flagged.filter("NOT _repeats").select(
            key,
            F.row_number().over(window).cast("bigint").alias("version_no"),
            value_col,
            F.col(time_col).alias("valid_from"),
            F.lead(time_col).over(window).alias("valid_to"),
            (next_position - F.col("_place")).alias("entries"),
            *({_BLOCK_COLUMN} & set(subset.columns)),
        )

    def merge_periods(periods: DataFrame, block_window: WindowSpec) -> DataFrame:
        boundaries = periods.groupBy(key, _BLOCK_COLUMN).agg(
            F.expr("count(*) AS _pieces"),
            F.expr("min(valid_from) AS _from"),
            F.min_by(F.struct(value_col), "version_no").alias("_head"),
            F.max_by(F.struct(value_col), "version_no").alias("_tail"),
        )
        is_continuation = (
            F.col("_head").eqNullSafe(F.lag("_tail").over(block_window)).cast("int")
        )
        summary = boundaries.withColumn(
            "_new", F.col("_pieces") - is_continuation
        ).select(
            key,
            _BLOCK_COLUMN,
            (F.sum("_new").over(block_window) - F.col("_pieces")).alias("_offset"),
            F.lead("_from").over(block_window).alias("_next_from"),
        )
        return (
            _join_block_summary(periods, summary, key)
            .groupBy(key, F.expr("version_no + _offset AS version_no"), value_col)
            .agg(
                F.expr("min(valid_from) AS valid_from"),
                F.expr(
                    f"max_by(coalesce(valid_to, _next_from), {_BLOCK_COLUMN}) AS valid_to"
                ),
                F.expr("sum(entries) AS entries"),
            )
        )

    return _apply_ordered_by_key(
        df.select(key, value_col, *order_by),
        key,
        order_by,
        build_periods,
        merge_periods,
    )


def _apply_ordered_by_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    apply_window: Callable[[DataFrame, WindowSpec], DataFrame],
    merge_blocks: Callable[[DataFrame, WindowSpec], DataFrame],
) -> DataFrame:
    """Run ``apply_window`` on each non-skewed key and on each block of a hot key.

    ``merge_blocks`` then reconciles the per-block results, given a window over a key's blocks.
    """
    key_window = Window.partitionBy(key).orderBy(*order_by)
    is_hot = build_hot_key_predicate(df, [key])
    if is_hot is None:
        return apply_window(df, key_window)

    blocks = assign_range_blocks(df.filter(is_hot), key, order_by)
    regular_df = apply_window(df.filter(~is_hot), key_window)
    block_results = apply_window(
        blocks, Window.partitionBy(key, _BLOCK_COLUMN).orderBy(*order_by)
    )
    hot_df = merge_blocks(block_results, Window.partitionBy(key).orderBy(_BLOCK_COLUMN))
    return regular_df.unionByName(hot_df.select(*map(quoted, regular_df.columns)))


def _join_block_summary(blocks: DataFrame, summary: DataFrame, key: str) -> DataFrame:
    # Blocks are key ranges, so the summary has at most one row per hot key plus one per block.
    # Spark measures its size and broadcasts it if it is within the session's threshold.
    renamed = summary.withColumnsRenamed({key: "_key", _BLOCK_COLUMN: "_summed_block"})
    return blocks.join(
        renamed, F.expr(f"{quoted(key)} <=> _key AND {_BLOCK_COLUMN} = _summed_block")
    )
