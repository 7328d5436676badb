"""Joins without row fan-out: first-match joins, lookups and merges by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loadquay.names import quoted
from loadquay.operators.skew import balanced_join

_MATCH_COLUMN = "_match"


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = (), last: bool = False
) -> DataFrame:
    """Keep the first row per key in ``order_by`` order, or the last if ``last`` is true.

    Nulls sort last in either direction. Ties are broken by the remaining columns, so the result
    does not depend on partitioning. Each task deduplicates locally before the shuffle, which keeps
    hot keys cheap.
    """
    sort_cols = dict.fromkeys(
        [*order_by, *(name for name in df.columns if name not in keys)]
    )
    if not sort_cols:
        return df.distinct()
    direction = F.desc_nulls_last if last else F.asc_nulls_last
    window = Window.partitionBy(*map(quoted, keys)).orderBy(
        *(direction(quoted(name)) for name in sort_cols)
    )
    ranked = df.withColumn("_place", F.row_number().over(window))
    return ranked.filter("_place = 1").drop("_place")


def left_join_first(
    left: DataFrame,
    right: DataFrame,
    on: str,
    order_by: Sequence[str] = (),
    last: bool = False,
    matched: str | None = None,
    values: Sequence[str] | None = None,
) -> DataFrame:
    """Left join each row to its first match in ``right``.

    There is exactly one output row per left row, and the join is null-safe. A match overwrites
    shared columns, even with null; unmatched rows are unchanged. ``values`` limits the columns
    taken from ``right``, and ``matched`` names an extra boolean column that indicates whether
    there was a match.
    """
    if values is None:
        values = [name for name in right.columns if name != on]
    required_cols = map(quoted, dict.fromkeys([on, *order_by, *values]))
    deduped = deduplicate_by_key(right.select(*required_cols), [on], order_by, last)
    matches = deduped.select(
        quoted(on), F.struct(*map(quoted, values or [on])).alias(_MATCH_COLUMN)
    )

    updates = {}
    for name in values:
        fallback = quoted(name) if name in left.columns else "NULL"
        updates[name] = F.expr(
            f"IF({_MATCH_COLUMN} IS NULL, {fallback}, {_MATCH_COLUMN}.{quoted(name)})"
        )
    if matched:
        updates[matched] = F.isnotnull(_MATCH_COLUMN)
    return balanced_join(left, matches, [on]).withColumns(updates).drop(_MATCH_COLUMN)


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    value: str,
    order_by: Sequence[str] = (),
    last: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Set the ``value`` column by looking up each row's ``key`` in ``lookup_df``.

    An entry with a null value counts as a match. A missing key fails the query when the result is
    evaluated, unless ``strict`` is false, in which case the value is null.
    """
    joined = left_join_first(
        df.drop(value), lookup_df, key, order_by, last, "_found", [value]
    )
    if strict:
        # Assert in a filter because Spark would prune the check from an unused column.
        message = F.format_string("no dictionary entry for the key %s", quoted(key))
        joined = joined.filter(F.assert_true("_found", message).isNull())
    return joined.drop("_found")


def union_all(inputs: Sequence[DataFrame]) -> DataFrame:
    """Union the inputs by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), inputs)


def merge_feeds(
    feeds: Sequence[DataFrame],
    on: str,
    values: Sequence[str],
    order_by: Sequence[str],
    last: bool = False,
) -> DataFrame:
    """Merge any number of feeds into one row per key found in any of them.

    Each column in ``values`` takes its first (or last) non-null value in ``order_by`` order,
    independently of the others. This is a single aggregation with a map-side combine. It collects
    no arrays and also works on streaming DataFrames.
    """
    agg_func = "max_by" if last else "min_by"
    sort_key = f"struct({', '.join(map(quoted, order_by))})"
    agg_exprs = [
        F.expr(f"{agg_func}({name}, IF({name} IS NULL, NULL, {sort_key})) AS {name}")
        for name in map(quoted, values)
    ]
    return union_all(feeds).groupBy(quoted(on)).agg(*agg_exprs)


def apply_changes(target: DataFrame, changes: DataFrame, on: str) -> DataFrame:
    """Upsert ``changes`` into ``target``. Both must have one row per key.

    Columns present in ``changes`` are overwritten and other target columns are preserved. The
    ``outcome`` column is ``inserted``, ``updated``, ``unchanged`` if the new values equal the old
    ones, or ``kept`` if the key is not in ``changes``.
    """
    values = [name for name in changes.columns if name != on]
    record = F.struct(*map(quoted, values))
    old = target.withColumn("_old", record)
    new = changes.select(F.col(quoted(on)).alias("_key"), record.alias("_new"))
    outcome = """CASE WHEN _new IS NULL THEN 'kept' WHEN _old IS NULL THEN 'inserted'
                      WHEN _old = _new THEN 'unchanged' ELSE 'updated' END"""
    merged = {name: F.expr(f"coalesce(_new, _old).{quoted(name)}") for name in values}
    return (
        old.join(new, F.expr(f"{quoted(on)} <=> _key"), "full")
        .withColumns(
            {on: F.coalesce(quoted(on), "_key"), **merged, "outcome": F.expr(outcome)}
        )
        .drop("_old", "_key", "_new")
    )
