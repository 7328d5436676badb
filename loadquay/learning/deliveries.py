"""Anomaly detection for delivered files, so that outliers can be held back before loading.

Each file is profiled by row count and malformed line rate, and each column by its empty and invalid
rates and the typical length, magnitude and age of its values. A table's baseline is the median and
spread of each metric across its files. Both statistics are robust as long as most files are normal,
so outliers are not masked by being included in the training data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import csv_fields
from loadquay.operators.parsing import with_column_computed_once
from loadquay.operators.routing import WELL_FORMED_CONDITION, with_registry_entry
from loadquay.operators.skew import balanced_join
from loadquay.reports.columns import cell_number, cell_time
from loadquay.scratch import materialize

# Each metric has an expression to average per file and a minimum spread, which prevents false
# positives from small changes in a very stable metric. Length, magnitude and age are log-scaled.
_METRICS = {
    "malformed_share": (
        "IF(place = 0 AND line_no != 1, double(NOT well_formed), NULL)",
        0.01,
    ),
    "empty_share": ("double(text = '')", 0.02),
    "invalid_share": (
        """IF(declared_type IN ('INTEGER', 'FLOAT', 'TIMESTAMP', 'DATETIME') AND text != '',
              double(number IS NULL AND time IS NULL), NULL)""",
        0.02,
    ),
    "length": (
        "IF(declared_type = 'STRING', log1p(length(nullif(text, ''))), NULL)",
        0.05,
    ),
    "magnitude": ("signum(number) * log1p(abs(number))", 0.1),
    "age": ("asinh((unix_seconds(exported_at) - unix_seconds(time)) / 86400)", 0.3),
}
_MIN_SIZE_SPREAD = 0.25
# Width of the shortest interval covering half of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def detect_anomalous_deliveries(
    lines: DataFrame, registry: DataFrame, threshold: float = 5.0, min_files: int = 5
) -> DataFrame:
    """Fit baselines on the landed files and score the same files against them."""
    metrics = materialize(compute_file_metrics(lines, registry))
    return score_files(metrics, fit_baselines(metrics, min_files), threshold)


def compute_file_metrics(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Profile the files of registered tables in one scan, with one row per file, column and metric.

    ``value`` is the mean of ``samples`` observations with the given ``variance``.
    """
    parsed_df = with_column_computed_once(
        with_registry_entry(lines, registry), "fields", csv_fields(F.col("line"))
    )
    # Position 0 represents the whole line, and subsequent positions represent its fields.
    valid_fields_expr = f"IF(line_no != 1 AND {WELL_FORMED_CONDITION}, fields, array())"
    cells = (
        parsed_df.selectExpr(
            "*",
            f"posexplode(concat(array(string(NULL)), {valid_fields_expr})) AS (place, text)",
        )
        .selectExpr(
            "*",
            f"{WELL_FORMED_CONDITION} AS well_formed",
            "get(column_names, place - 1) AS column_name",
            "get(column_types, place - 1) AS declared_type",
        )
        .withColumns({"number": cell_number(), "time": cell_time()})
        .withColumns({name: F.expr(expr) for name, (expr, _) in _METRICS.items()})
    )
    metric_exprs = [
        f"""struct('{name}' AS measure, avg({name}) AS value, count({name}) AS samples,
                   var_pop({name}) AS variance, {min_spread}D AS least_spread)"""
        for name, (_, min_spread) in _METRICS.items()
    ]
    size_expr = f"""struct('size' AS measure,
                      IF(column_name IS NULL, log1p(count(malformed_share)), NULL) AS value,
                      bigint(NULL) AS samples, 0D AS variance,
                      {_MIN_SIZE_SPREAD}D AS least_spread)"""
    return (
        cells.groupBy("file_name", "table_name", "column_name")
        .agg(F.expr(f"array({', '.join([size_expr, *metric_exprs])}) AS measures"))
        .selectExpr("file_name", "table_name", "column_name", "inline(measures)")
        .filter("value IS NOT NULL")
    )


def fit_baselines(metrics: DataFrame, min_files: int = 5) -> DataFrame:
    """Return the median (``usual``) and ``spread`` of each metric with at least ``min_files`` files.

    The spread is estimated from the shortest interval that covers more than half of the files.
    """
    quantiles = F.percentile_approx("value", [step / 20 for step in range(21)])
    shortest_half_expr = (
        "array_min(transform(sequence(0, 9), step -> steps[step + 11] - steps[step]))"
    )
    return (
        metrics.groupBy("table_name", "column_name", "measure")
        .agg(
            F.expr("count(*) AS files"),
            quantiles.alias("steps"),
            F.expr("percentile_approx(variance, 0.5) AS usual_variance"),
        )
        .filter(F.col("files") >= min_files)
        .selectExpr(
            "* EXCEPT (files, steps)",
            "steps[10] AS usual",
            f"{shortest_half_expr} / {_NORMAL_IQR}D AS spread",
        )
    )


def score_files(
    metrics: DataFrame, baselines: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return one row per file with the metric that deviates most from its baseline.

    ``score`` is that metric's absolute z-score, and ``unusual`` flags scores above ``threshold``.
    A file whose table has no baseline gets a null score and is not flagged.
    """
    # The mean of a small file is subject to sampling error, even if its values are all identical.
    sampling_variance_expr = (
        "coalesce(greatest(variance, usual_variance, 1 / samples) / samples, 0)"
    )
    z_score_expr = f"abs(value - usual) / sqrt(pow(spread, 2) + pow(least_spread, 2) + {sampling_variance_expr})"
    max_deviation_expr = f"""max(IF(usual IS NULL, NULL, struct(
        {_round_to_four_decimals(z_score_expr)} AS score, measure, column_name,
        {_round_to_four_decimals("value")} AS observed, {_round_to_four_decimals("usual")} AS usual)))"""
    return (
        balanced_join(metrics, baselines, ["table_name", "column_name", "measure"])
        .groupBy("file_name", "table_name")
        .agg(F.expr(f"{max_deviation_expr} AS worst"))
        .selectExpr(
            "file_name",
            "table_name",
            f"coalesce(worst.score > {threshold}D, false) AS unusual",
            "worst.*",
        )
    )


def _round_to_four_decimals(expr: str) -> str:
    """Round a SQL expression to remove floating-point noise caused by summation order."""
    return f"double(CAST({expr} AS DECIMAL(18, 4)))"
