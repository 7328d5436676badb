"""Column profiles for all landed tables, each computed in one scan of the well-formed lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadquay.functions.notation import (
    finite_or_null,
    to_float,
    to_integer,
    to_timestamp,
)
from loadquay.operators.coercion import get_conversion_error
from loadquay.operators.routing import extract_landed_cells
from loadquay.operators.skew import partition_group_id

# HyperLogLog sketches with 2**14 registers have a standard error of about 0.8%.
_HLL_PRECISION = 14
# Relative rank error is at most 1/2000 from each quantile summary, plus 1/500 from merging them.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILE_POINTS = 500


def cell_number() -> Column:
    """Parse an INTEGER or FLOAT cell as a finite double, or return null."""
    text = F.col("text")
    return F.when(
        F.expr("declared_type = 'INTEGER'"), to_integer(text).cast("double")
    ).when(F.expr("declared_type = 'FLOAT'"), finite_or_null(to_float(text)))


def cell_time() -> Column:
    """Parse a TIMESTAMP or DATETIME cell as a timestamp, or return null."""
    return F.when(
        F.expr("declared_type IN ('TIMESTAMP', 'DATETIME')"),
        to_timestamp(F.col("text")),
    )


def count_defaulted_values(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Count empty and invalid values per column; ingestion replaces both with defaults."""
    conversion_error = get_conversion_error(F.col("text"), F.col("declared_type"))
    return (
        extract_landed_cells(lines, registry)
        .groupBy("table_name", "column_name", "declared_type")
        .agg(
            F.expr("count(*) AS total_values"),
            F.expr("count_if(text = '') AS empty_values"),
            F.count(conversion_error).alias("invalid_values"),
        )
    )


def profile_columns(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute each column's exact distinct count, maximum length and value range."""
    # Deduplicate first so that each value is cast only once.
    distinct_values = (
        extract_landed_cells(lines, registry)
        .select("table_name", "column_name", "declared_type", "text")
        .distinct()
        .withColumns({"number": cell_number(), "time": cell_time()})
    )
    return distinct_values.groupBy("table_name", "column_name").agg(
        F.expr("count_if(text != '') AS distinct_values"),
        F.expr("max(length(text)) AS max_length"),
        F.expr("min(number) AS min_number"),
        F.expr("max(number) AS max_number"),
        F.expr("min(time) AS min_time"),
        F.expr("max(time) AS max_time"),
    )


def estimate_distinct_counts(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Estimate each column's distinct count with HyperLogLog. Only sketches are shuffled."""
    return (
        extract_landed_cells(lines, registry)
        .groupBy("table_name", "column_name", partition_group_id())
        .agg(
            F.expr("count_if(text != '') AS filled"),
            F.expr(f"hll_sketch_agg(nullif(text, ''), {_HLL_PRECISION}) AS sketch"),
        )
        .groupBy("table_name", "column_name")
        .agg(
            F.expr("sum(filled) AS filled_values"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS distinct_estimate"),
        )
    )


def estimate_float_percentiles(
    lines: DataFrame,
    registry: DataFrame,
    percentiles: Sequence[int] = (1, 25, 50, 75, 99),
) -> DataFrame:
    """Estimate percentiles of the valid, finite values of each FLOAT column.

    Each partition group is summarized as evenly spaced quantiles, weighted by its value count.
    The percentiles are computed from the cumulative weights of these quantiles across all groups.
    """
    float_cells = extract_landed_cells(lines, registry).filter(
        "declared_type = 'FLOAT'"
    )
    probabilities = [(i + 1) / _PERCENTILE_POINTS for i in range(_PERCENTILE_POINTS)]
    column_window = Window.partitionBy("table_name", "column_name")
    return (
        float_cells.withColumn("value", finite_or_null(to_float(F.col("text"))))
        .groupBy("table_name", "column_name", partition_group_id())
        .agg(
            F.expr("count(value) AS weight"),
            F.percentile_approx("value", probabilities, _PERCENTILE_ACCURACY).alias(
                "points"
            ),
        )
        .selectExpr("table_name", "column_name", "weight", "explode(points) AS point")
        .withColumn("reached", F.sum("weight").over(column_window.orderBy("point")))
        .withColumn("total", F.sum("weight").over(column_window))
        .withColumn("pct", F.explode(F.lit(list(percentiles))))
        .filter("reached / total >= pct / 100")
        .groupBy("table_name", "column_name", "pct")
        .agg(
            F.expr(f"min(total) DIV {_PERCENTILE_POINTS} AS value_count"),
            F.expr("min(point) AS estimate"),
        )
    )
