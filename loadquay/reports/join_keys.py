"""Reports on the quality of names as a join key, computed without running the row-level join."""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.feeds import extract_names
from loadquay.names import quoted, to_sql_literal
from loadquay.operators.joins import union_all
from loadquay.operators.skew import partition_group_id
from loadquay.sources.lines import LINE_ORDER

# Theta sketches with 2**15 entries have a standard error of about 0.6%.
_THETA_PRECISION = 15
# Predicates that classify a name by which sides of the join it appears on.
_SIDE_CONDITIONS = {
    "both": "left_rows > 0 AND right_rows > 0",
    "left_only": "right_rows = 0",
    "right_only": "left_rows = 0",
}


def count_rows_per_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count occurrences of each distinct row in two inputs, as ``left_rows`` and ``right_rows``."""
    tagged = union_all(
        [left.selectExpr("*", "true AS _left"), right.selectExpr("*", "false AS _left")]
    )
    return tagged.groupBy(*map(quoted, left.columns)).agg(
        F.expr("count_if(_left) AS left_rows"),
        F.expr("count_if(NOT _left) AS right_rows"),
    )


def compute_join_coverage(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    """Count matched, left-only and right-only names and rows, and the inner join's output rows."""
    agg_exprs = [f"""struct(
                '{side}' AS side,
                count_if({condition}) AS distinct_names,
                coalesce(sum(IF({condition}, left_rows, 0)), 0) AS left_rows,
                coalesce(sum(IF({condition}, right_rows, 0)), 0) AS right_rows,
                coalesce(sum(IF({condition}, left_rows * right_rows, 0)), 0) AS pair_count
            )""" for side, condition in _SIDE_CONDITIONS.items()]
    summary = _count_rows_per_name(email_lines, people).agg(
        F.expr(f"array({', '.join(agg_exprs)}) AS sides")
    )
    return summary.selectExpr("inline(sides)")


def rank_largest_groups(
    email_lines: DataFrame, people: DataFrame, top_n: int = 100
) -> DataFrame:
    """Rank the ``top_n`` names by their combined row count across both sides."""
    entry_expr = "struct(-(left_rows + right_rows) AS rank, name, left_rows, right_rows) AS entry"
    return (
        _count_rows_per_name(email_lines, people)
        .selectExpr(entry_expr)
        .orderBy("entry.rank", "entry.name")
        .limit(top_n)
        .agg(F.expr("sort_array(collect_list(entry)) AS ranking"))
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr(
            "place + 1 AS place", "entry.name", "entry.left_rows", "entry.right_rows"
        )
    )


def find_lookup_misses(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    """List names missing from the warehouse, with line and file counts and first occurrence."""
    name_counts_per_file = (
        extract_names(email_lines)
        .groupBy("name", "file_name")
        .agg(
            F.expr("count(*) AS line_count"),
            F.min(F.struct(*LINE_ORDER)).alias("first"),
        )
    )
    return (
        name_counts_per_file.groupBy("name")
        .agg(
            F.expr("sum(line_count) AS line_count"),
            F.expr("count(*) AS file_count"),
            F.expr("min(first) AS first"),
        )
        .join(people.select("name").distinct(), "name", "anti")
        .selectExpr(
            "* EXCEPT (first)",
            "first.file_name AS first_file",
            "first.line_no AS first_line_no",
        )
    )


def find_ambiguous_matches(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    """List names in the email files that match multiple distinct jobs in the warehouse."""
    entry_expr = "struct(loaded_at, entry_id, job)"
    ambiguous_names = (
        people.groupBy("name", "job")
        .agg(
            F.expr(f"min({entry_expr}) AS first"), F.expr(f"max({entry_expr}) AS last")
        )
        .groupBy("name")
        .agg(
            F.expr("count(*) AS distinct_jobs"),
            F.expr("min(first).job AS first_job"),
            F.expr("max(last).job AS last_job"),
        )
        .filter("distinct_jobs > 1")
    )
    email_counts = (
        extract_names(email_lines)
        .groupBy("name")
        .agg(F.expr("count(*) AS email_records"))
    )
    return email_counts.join(ambiguous_names, "name")


def estimate_frequent_names(names: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Estimate counts for ``name`` values with a relative frequency of at least ``min_support``.

    There are no false negatives, and no name below half the threshold is reported. A frequent-items
    sketch keeps the error below a quarter of the threshold, in one scan without shuffling names.
    """
    max_items_tracked = math.ceil(16 / min_support)
    top_k = math.ceil(2 / min_support)
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
    return (
        names.groupBy(partition_group_id())
        .agg(
            F.expr("count(*) AS total"),
            F.expr(f"approx_top_k_accumulate(name, {max_items_tracked}) AS sketch"),
        )
        # Group by a constant so that empty input yields no rows instead of merging zero sketches.
        .groupBy(F.lit(True))
        .agg(F.expr("sum(total) AS total"), F.expr(f"{top_k_expr} AS frequent"))
        .selectExpr("total", "inline(frequent) AS (name, line_estimate)")
        .filter(f"line_estimate >= total * {0.75 * min_support}D")
        .drop("total")
    )


def estimate_name_overlaps(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate the distinct ``name`` counts and their intersection size for each pair of sources.

    Each source is scanned once into a theta sketch, and only the sketches are intersected.
    """
    # Hash the names first because theta sketches ignore empty strings.
    hashed_sources = [
        df.filter("name IS NOT NULL").selectExpr(
            f"{to_sql_literal(source)} AS source", "xxhash64(name) AS name_hash"
        )
        for source, df in sources.items()
    ]
    pair_exprs = [
        f"struct({to_sql_literal(a)} AS source_a, {to_sql_literal(b)} AS source_b)"
        for a, b in combinations(sorted(sources), 2)
    ]
    estimate_template = "coalesce(theta_sketch_estimate({}), 0)"
    return (
        union_all(hashed_sources)
        .groupBy("source", partition_group_id())
        .agg(F.expr(f"theta_sketch_agg(name_hash, {_THETA_PRECISION}) AS sketch"))
        .groupBy("source")
        .agg(F.expr(f"theta_union_agg(sketch, {_THETA_PRECISION}) AS sketch"))
        .agg(
            F.expr("map_from_entries(collect_list(struct(source, sketch))) AS sketches")
        )
        .selectExpr("sketches", f"inline(array({', '.join(pair_exprs)}))")
        .selectExpr(
            "source_a", "source_b", "sketches[source_a] AS a", "sketches[source_b] AS b"
        )
        .selectExpr(
            "source_a",
            "source_b",
            f"{estimate_template.format('a')} AS names_a",
            f"{estimate_template.format('b')} AS names_b",
            f"{estimate_template.format('theta_intersection(a, b)')} AS shared_names",
        )
    )


def _count_rows_per_name(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    return count_rows_per_side(
        extract_names(email_lines).select("name"), people.select("name")
    )
