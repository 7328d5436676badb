"""Skew-resistant joins for data where one key accounts for a large share of the rows.

Placeholder names, one huge file or one dominant table are common in landed data. A small side is
broadcast, which is unaffected by skew. Otherwise hot keys are detected by sampling and salted.
Sampling only affects partitioning: results are the same whichever keys are detected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from loadquay.errors import SchemaMismatchError
from loadquay.names import quoted

# Session config: the row count at which a key is spread over several tasks. If unset, the threshold
# is half the average row count per task, so there are at most two hot keys per task.
HOT_KEY_ROWS_KEY = "spark.loadquay.hotKeyRows"

_MIN_HOT_KEY_ROWS = 20_000
_HOT_KEYS_PER_TASK = 2
_SAMPLED_ROWS_PER_HOT_KEY = 50
_TASKS_PER_GROUP = 1_000
_SALT_COLUMN = "_salt"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``; for a plain scan, the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the size of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def partition_group_id() -> Column:
    """Return a grouping column that combines up to 1,000 consecutive input partitions.

    Sketches are merged per group first. Otherwise a single task would have to read one sketch from
    each of the hundreds of thousands of tasks that scan a very large input.
    """
    return F.expr(f"spark_partition_id() DIV {_TASKS_PER_GROUP} AS task_group")


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate on ``keys`` matching the hot keys of ``df``, or None if there are none.

    This scans the key columns once and collects only the hashes of hot keys to the driver.
    """
    spark = df.sparkSession
    configured_threshold = spark.conf.get(HOT_KEY_ROWS_KEY, None)
    threshold = int(configured_threshold or _MIN_HOT_KEY_ROWS)
    min_samples = min(threshold, _SAMPLED_ROWS_PER_HOT_KEY)
    key_hash = f"xxhash64({', '.join(map(quoted, keys))})"
    sample = df.sample(fraction=min_samples / threshold, seed=0).selectExpr(
        f"{key_hash} AS key"
    )
    # The rollup adds a grand total row with the sample size, which sorts first.
    key_counts = sample.rollup("key").count().filter(f"count >= {min_samples}")
    if configured_threshold:
        hot_keys = key_counts.filter("key IS NOT NULL").collect()
    else:
        max_hot_keys = _HOT_KEYS_PER_TASK * get_shuffle_partitions(spark)
        ranked = key_counts.orderBy(F.desc("count"), "key").take(max_hot_keys + 1)
        hot_keys = [
            row
            for row in ranked[1:]
            if row["count"] * max_hot_keys >= ranked[0]["count"]
        ]
    if not hot_keys:
        return None
    return F.expr(f"{key_hash} IN ({', '.join(f'{row.key}L' for row in hot_keys)})")


def balanced_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed ``left`` to a ``right`` that has few rows per key.

    ``how`` is ``left``, ``inner``, ``semi`` or ``anti``. Null keys match each other. The result
    has the columns of ``left``, followed by the non-key columns of ``right``.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"unsupported join type {how!r}")
    for key in keys:
        if (
            left.schema[key].dataType.simpleString()
            != right.schema[key].dataType.simpleString()
        ):
            raise SchemaMismatchError(
                f"join key {key!r} has a different type on each side"
            )
    if fits_broadcast(right):
        return _null_safe_join(left, F.broadcast(right), keys, how)
    if left.isStreaming:
        return _null_safe_join(left, right, keys, how)
    if fits_broadcast(left):
        # Small batch, large table: prefilter with a broadcast semi join to shuffle only matches.
        left_keys = F.broadcast(left.select(*map(quoted, keys)).distinct())
        return _null_safe_join(
            left, _null_safe_join(right, left_keys, keys, "semi"), keys, how
        )
    is_hot = build_hot_key_predicate(left, keys)
    if is_hot is None:
        return _null_safe_join(left, right, keys, how)

    # Derive the salt deterministically from the row and its input partition, so a retried task
    # sends each row to the same partition and identical rows are still spread out.
    num_salts = F.when(is_hot, get_shuffle_partitions(left.sparkSession)).otherwise(1)
    hash_cols = [
        quoted(f.name) for f in left.schema if isinstance(f.dataType, AtomicType)
    ]
    salted = left.withColumn(
        _SALT_COLUMN, F.pmod(F.hash(F.spark_partition_id(), *hash_cols), num_salts)
    )
    replicated = right.withColumn(
        _SALT_COLUMN, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return _null_safe_join(salted, replicated, [*keys, _SALT_COLUMN], how).drop(
        _SALT_COLUMN
    )


def _null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_aliases = {key: f"_right_key_{index}" for index, key in enumerate(keys)}
    condition = " AND ".join(
        f"{quoted(key)} <=> {alias}" for key, alias in key_aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(key_aliases), F.expr(condition), how)
    return joined.drop(*key_aliases.values())
