"""Cogrouping of several inputs by a shared key, with one array per input.

Each group is a single row, so it must fit in a task's memory. For enrichment, which needs no
arrays, use :mod:`loadquay.operators.joins`. If arrays are needed and a group may be very large,
use :func:`cogroup_pages`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadquay.names import quoted
from loadquay.operators.joins import deduplicate_by_key, union_all
from loadquay.operators.ordered import add_row_number, assign_range_blocks
from loadquay.operators.skew import balanced_join, build_hot_key_predicate
from loadquay.scratch import materialize


class CogroupInput(NamedTuple):
    """One cogroup input: a DataFrame and the column or struct to collect from each row."""

    rows: DataFrame
    element: str | Column


def key_by(df: DataFrame, key: str, required: bool = True) -> DataFrame:
    """Return each row as a ``key`` column and a ``record`` struct of all its columns.

    A missing key column is an error if ``required`` is true, and gives a null key otherwise.
    """
    use_key_column = required or key in df.columns
    key_expr = F.col(quoted(key)) if use_key_column else F.lit(None).cast("string")
    return df.select(key_expr.alias("key"), F.struct("*").alias("record"))


def cogroup(
    sides: Mapping[str, CogroupInput], on: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key found in any input, with a complete array per input.

    Arrays are sorted ascending by ``order_by``, then by element, nulls first. An input without the
    key gets an empty array. Null keys form one group. Any number of inputs takes a single shuffle,
    except for hot keys. Those are split into range blocks, which are sorted and stripped of their
    ``order_by`` columns in parallel, so the final task only concatenates sorted arrays.
    """
    tagged = _union_tagged_inputs(sides, on, order_by)
    is_hot = build_hot_key_predicate(tagged, [on])
    if is_hot is None:
        return tagged.groupBy(on).agg(*map(_collect_sorted_list, sides))
    names = list(map(quoted, sides))
    hot_df = (
        assign_range_blocks(tagged.filter(is_hot), on, names)
        .groupBy(on, "_block")
        .agg(*map(_collect_sorted_list, sides))
        .groupBy(on)
        .agg(F.sort_array(F.collect_list(F.struct("_block", *names))).alias("_blocks"))
        .select(on, *(F.expr(f"flatten(_blocks.{name}) AS {name}") for name in names))
    )
    return (
        tagged.filter(~is_hot)
        .groupBy(on)
        .agg(*map(_collect_sorted_list, sides))
        .union(hot_df)
    )


def cogroup_unordered(sides: Mapping[str, CogroupInput], on: str) -> DataFrame:
    """Like :func:`cogroup`, with unsorted arrays that are partially aggregated before the shuffle."""
    arrays = (
        F.expr(f"collect_list({name})._element AS {name}")
        for name in map(quoted, sides)
    )
    return _union_tagged_inputs(sides, on, ()).groupBy(on).agg(*arrays)


def cogroup_pages(
    sides: Mapping[str, CogroupInput],
    on: str,
    order_by: Sequence[str] = (),
    page_size: int = 10_000,
) -> DataFrame:
    """Like :func:`cogroup`, but paginate each group into rows of at most ``page_size`` elements.

    ``page_no`` starts at 1 for each key. Concatenating an input's arrays in page order gives its
    complete array, and no task holds more than one page of a key at a time.
    """
    # Nulls sort first, so sorting by the inputs in reverse order puts the first input's rows first.
    numbered = add_row_number(
        _union_tagged_inputs(sides, on, order_by), on, list(sides)[::-1], "_place"
    )
    page_no = F.expr(f"(_place - 1) DIV {page_size} + 1 AS page_no")
    return numbered.groupBy(on, page_no).agg(*map(_collect_sorted_list, sides))


def unnest_first(groups: DataFrame, on: str, source: str, join: str) -> DataFrame:
    """Flatten groups into one row per source record, merged with the first join record.

    Both arrays must hold structs. The join record overwrites shared fields; if the group has no
    join record, the source record is unchanged and the other fields are null. Also accepts the
    paginated output of :func:`cogroup_pages`.
    """
    # Select the first join record before exploding to avoid copying the array to every output row.
    with_first = groups.withColumn("_join", F.get(join, 0))
    if "page_no" in groups.columns:
        with_first = _propagate_first_join_record(with_first, on)
    pairs = with_first.select(on, "_join", F.explode(source).alias("_source"))
    merged = {
        name: f"_source.{name}" for name in _get_non_key_fields(groups, source, on)
    }
    for name in _get_non_key_fields(groups, join, on):
        merged[name] = f"IF(_join IS NULL, {merged.get(name, 'NULL')}, _join.{name})"
    return pairs.selectExpr(
        on, *(f"{value} AS {name}" for name, value in merged.items())
    )


def _propagate_first_join_record(pages: DataFrame, on: str) -> DataFrame:
    """Copy each group's first ``_join`` record to all its pages. Multi-page groups are rare."""
    multi_page_keys = pages.filter("page_no = 2").select(F.col(on).alias("_key"))
    candidates = (
        pages.filter("_join IS NOT NULL")
        .select(on, "page_no", F.col("_join").alias("_first"))
        .join(multi_page_keys, F.col(on).eqNullSafe(F.col("_key")), "semi")
    )
    first_df = materialize(
        deduplicate_by_key(candidates, [on], ["page_no"]).drop("page_no")
    )
    return balanced_join(pages, first_df, [on]).withColumn(
        "_join", F.coalesce("_first", "_join")
    )


def _union_tagged_inputs(
    sides: Mapping[str, CogroupInput], on: str, order_by: Sequence[str]
) -> DataFrame:
    """Union the inputs, giving each its own struct column that is null in the others' rows."""

    def tag_input(name: str, side: CogroupInput) -> DataFrame:
        element = F.col(side.element) if isinstance(side.element, str) else side.element
        return side.rows.select(
            on, F.struct(*order_by, element.alias("_element")).alias(name)
        )

    return union_all([tag_input(name, side) for name, side in sides.items()])


def _collect_sorted_list(name: str) -> Column:
    return F.expr(
        f"sort_array(collect_list({quoted(name)}))._element AS {quoted(name)}"
    )


def _get_non_key_fields(groups: DataFrame, name: str, on: str) -> list[str]:
    element_type = groups.schema[name].dataType.elementType
    if not isinstance(element_type, StructType):
        raise TypeError(
            f"the list {name!r} must hold structs, not {element_type.simpleString()}"
        )
    return [quoted(field) for field in element_type.names if field != on]
