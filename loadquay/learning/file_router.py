"""Predict a file's target table from its contents when the file name does not identify it.

The model is naive Bayes over field shape patterns: ``2024-01-05`` has the pattern ``9999-99-99``
and ``Ada Example`` has ``Aa Aa``. Training and prediction use integer sums, so results are
deterministic regardless of partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadquay.operators.parsing import split_lines
from loadquay.operators.routing import with_registry_entry
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize

# Features emitted for each field. The first is constant, so every file gets a score for every
# table. The last two still match when columns are reordered or added.
_FEATURE_HASH_EXPRS = (
    "hash(0)",
    "hash(1, width)",
    "hash(2, width, place, shape)",
    "hash(3, width, shape)",
    "hash(4, place, shape)",
)
# Number of feature hash buckets, which bounds the model size per table.
_NUM_FEATURES = 1 << 18
# Smoothing probability for a feature that never occurs in a table's training data.
_UNSEEN_FEATURE_PROBABILITY = 1e-4
# Scale factor for representing logarithms and probabilities as fixed-point integers.
_FIXED_POINT_SCALE = 10_000


def suggest_tables(lines_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Train on the files of registered tables and predict a table for every other file."""
    features_df = materialize(extract_file_features(lines_df))
    model_df = materialize(
        train_router(with_registry_entry(features_df, registry_df, "semi"))
    )
    unrouted_df = with_registry_entry(features_df, registry_df, "anti").drop(
        "table_name"
    )
    return predict_tables(unrouted_df, model_df)


def extract_file_features(lines_df: DataFrame) -> DataFrame:
    """Return ``(file_name, feature, occurrences)`` from the text of the data lines."""
    # Mask first: it is cheap and reduces cardinality, so the shape regexes run on few values.
    masked_df = split_lines(
        lines_df.withColumn("line", F.expr("mask(line, 'A', 'a', '9')"))
    )
    return (
        masked_df.selectExpr(
            "file_name",
            "size(fields) AS width",
            "posexplode_outer(fields) AS (place, masked)",
        )
        .groupBy("file_name", "width", "place", "masked")
        .count()
        .withColumn("shape", _to_shape_pattern(F.col("masked")))
        .withColumn("view", F.explode(F.array(*map(F.expr, _FEATURE_HASH_EXPRS))))
        .groupBy("file_name", F.expr(f"pmod(view, {_NUM_FEATURES}) AS feature"))
        .agg(F.expr("sum(count) AS occurrences"))
    )


def train_router(labelled_df: DataFrame) -> DataFrame:
    """Train on features labelled with ``table_name``; return ``(feature, table_name, weight)``."""
    counts_df = labelled_df.groupBy("table_name", "feature").agg(
        F.expr("sum(occurrences) AS seen")
    )
    frequency_sql = "seen / sum(seen) OVER (PARTITION BY table_name)"
    weight_sql = f"bigint({_FIXED_POINT_SCALE} * log1p({frequency_sql} / {_UNSEEN_FEATURE_PROBABILITY}D))"
    return counts_df.selectExpr("feature", "table_name", f"{weight_sql} AS weight")


def predict_tables(features_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Return each file's ``predicted_table`` and a ``confidence`` between 0 and 1.

    The confidence is the table's probability with scores normalized by the file's field count.
    Without normalization it would be 1 for any long file, even one that resembles no table.
    """
    field_counts_df = features_df.groupBy("file_name").agg(
        F.expr(f"sum(occurrences) / {len(_FEATURE_HASH_EXPRS)} AS fields")
    )
    scores_df = (
        balanced_join(features_df, model_df, ["feature"], "inner")
        .groupBy("file_name", "table_name")
        .agg(F.expr("sum(CAST(occurrences AS DECIMAL(20, 0)) * int(weight)) AS score"))
        .join(field_counts_df, "file_name")
        .withColumn("best", F.max("score").over(Window.partitionBy("file_name")))
    )
    odds_sql = f"bigint({_FIXED_POINT_SCALE} * exp(double(score - best) / {_FIXED_POINT_SCALE} / fields))"
    return scores_df.groupBy("file_name").agg(
        F.expr("min(IF(score = best, table_name, NULL)) AS predicted_table"),
        F.expr(f"{_FIXED_POINT_SCALE} / sum({odds_sql}) AS confidence"),
    )


def _to_shape_pattern(masked: Column) -> Column:
    """Collapse runs of words or capitals to one letter, and truncate numbers to four digits."""
    shape = F.regexp_replace(masked, r"[a\p{Lo}\p{M}]++(?: a++)*+", "a")
    return F.regexp_replace(shape, r"(A)A++|(9999)9++", "$1$2")
