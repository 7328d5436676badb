"""Fuzzy name matching, trained on labels derived from shared email addresses.

Names are compared by ``skeleton``, a normalized form that ignores case, accents, spacing and
punctuation. An unmatched name's candidates are the warehouse skeletons within one edit of its own.
An email that maps to exactly one warehouse skeleton identifies that skeleton as its owner. A name
with such an email forms a positive example with the owner and a negative example with every other
candidate. Similar warehouse names with different owners are also negative examples.
A logistic regression learns which differences are typos and scores every candidate by its
spelling alone.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.feeds import parse_feed_records
from loadquay.functions.text import skeleton
from loadquay.operators.joins import deduplicate_by_key
from loadquay.operators.near_match import find_near_pairs
from loadquay.operators.skew import balanced_join
from loadquay.scratch import checkpoint, materialize
from loadquay.sources.lines import LINE_KEY
from loadquay.sources.tables import ENTRY_ORDER

_NORMALIZED_EMAIL_EXPR = "nullif(lower(trim(email)), '')"
_TYPED_CHAR_EXPR = "IF(edit IN ('added', 'replaced'), substr(skeleton, place, 1), '')"
_INTENDED_CHAR_EXPR = (
    "IF(edit IN ('dropped', 'replaced'), substr(suggestion, place, 1), '')"
)

# Candidate features. All have low cardinality, so identical training examples can be aggregated
# into weighted rows.
_FEATURES = {
    "edit": "edit",
    "typed": f"concat(edit, {_TYPED_CHAR_EXPR})",
    "meant": f"concat(edit, {_INTENDED_CHAR_EXPR})",
    "doubled": f"edit = 'added' AND {_TYPED_CHAR_EXPR} = substr(skeleton, place + 1, 1)",
    "digit": f"concat({_TYPED_CHAR_EXPR}, {_INTENDED_CHAR_EXPR}) RLIKE '[0-9]'",
    "near_start": "edit != 'same' AND place <= 3",
    "near_end": "edit != 'same' AND place > length(skeleton) - 3",
    "length": "floor(log2(length(skeleton)))",
    "rarity": "floor(log2(entry_count))",
}
_NUM_FEATURES = 1 << 12


def fuzzy_match_records(
    email_lines_df: DataFrame, people_df: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Enrich the email records that have no exact name match in the warehouse.

    Every such record is returned. If its best candidate scores at least ``threshold``,
    ``matched_name``, ``job`` and ``match_score`` are set; otherwise they are null. The score is
    between 0 and 1, but depends on the training distribution and is not a calibrated probability.
    """
    unmatched_df = find_unmatched_records(email_lines_df, people_df)
    entries_df = prepare_warehouse_entries(people_df)
    candidates_df = materialize(build_labelled_candidates(unmatched_df, entries_df))
    scored_df = score_candidates(
        candidates_df.filter("is_missed"), train_matcher(candidates_df)
    )
    above_threshold_df = scored_df.filter(F.col("match_score") >= threshold).selectExpr(
        "skeleton", "suggestion", "match_score", "edit = 'same' AS is_same"
    )
    best_candidates_df = deduplicate_by_key(
        above_threshold_df, ["skeleton"], ["is_same", "match_score"], last=True
    )
    first_entries_df = deduplicate_by_key(
        entries_df.drop("email"), ["skeleton"], ENTRY_ORDER
    ).selectExpr("skeleton AS suggestion", "name AS matched_name", "job")
    matches_df = best_candidates_df.join(first_entries_df, "suggestion").select(
        "skeleton", "matched_name", "job", "match_score"
    )
    return balanced_join(unmatched_df, materialize(matches_df), ["skeleton"]).drop(
        "skeleton"
    )


def find_unmatched_records(
    email_lines_df: DataFrame, people_df: DataFrame
) -> DataFrame:
    """Return the email records with no exact name match, adding the name's ``skeleton``."""
    records_df = parse_feed_records(email_lines_df, "email").select(
        *LINE_KEY, "name", "email"
    )
    unmatched_df = balanced_join(
        records_df, people_df.select("name").distinct(), ["name"], "anti"
    )
    return materialize(unmatched_df.withColumn("skeleton", skeleton(F.col("name"))))


def prepare_warehouse_entries(people_df: DataFrame) -> DataFrame:
    """Return the warehouse entries with a non-empty name, adding the name's ``skeleton``."""
    return materialize(
        people_df.filter("name != ''").withColumn("skeleton", skeleton(F.col("name")))
    )


def build_labelled_candidates(
    unmatched_df: DataFrame, entries_df: DataFrame
) -> DataFrame:
    """Return every candidate ``suggestion`` for each unmatched or warehouse ``skeleton``.

    ``is_missed`` flags skeletons that occur in an unmatched record, and ``edit`` and ``evidence``
    describe the difference. ``label`` is 1 if the candidate owns one of the skeleton's emails, 0 if
    only others do, and null if none of the emails has a unique owner.
    """
    name_emails_df = materialize(
        unmatched_df.selectExpr(
            "skeleton", f"{_NORMALIZED_EMAIL_EXPR} AS email", "true AS is_missed"
        )
        .union(entries_df.selectExpr("skeleton", _NORMALIZED_EMAIL_EXPR, "false"))
        .filter("skeleton != ''")
        .groupBy("skeleton", "email")
        .agg(
            F.expr("any(is_missed) AS is_missed"),
            F.expr("count_if(NOT is_missed) AS entries"),
        )
    )
    email_owners_df = materialize(
        name_emails_df.filter("entries > 0 AND email IS NOT NULL")
        .groupBy("email")
        .agg(F.expr("min(skeleton) AS suggestion"), F.expr("count(*) AS holders"))
        .filter("holders = 1")
    )
    email_matches_df = balanced_join(
        name_emails_df, email_owners_df, ["email"], "inner"
    ).select("skeleton", "suggestion")
    positive_pairs_df = materialize(
        email_matches_df.distinct().selectExpr("*", "1D AS shared")
    )
    skeletons_df = materialize(
        name_emails_df.groupBy("skeleton")
        .agg(
            F.expr("any(is_missed) AS is_missed"), F.expr("sum(entries) AS entry_count")
        )
        .join(
            positive_pairs_df.selectExpr("skeleton", "true AS has_owner").distinct(),
            "skeleton",
            "left",
        )
    )
    warehouse_names_df = skeletons_df.filter("entry_count > 0").selectExpr(
        "skeleton AS suggestion", "entry_count"
    )
    pairs_df = find_near_pairs(
        skeletons_df.selectExpr("skeleton AS name"),
        warehouse_names_df.selectExpr("suggestion AS name"),
        swaps=True,
        own_replacements=False,
    )
    features_sql = ", ".join(
        f"concat('{name}=', {expr})" for name, expr in _FEATURES.items()
    )
    # Materialize the pairs, or Spark estimates their size from the names and may broadcast them.
    return (
        materialize(pairs_df)
        .withColumnRenamed("name", "skeleton")
        .join(skeletons_df.drop("entry_count"), "skeleton")
        .filter("IF(edit = 'same', is_missed, skeleton != suggestion)")
        .join(warehouse_names_df, "suggestion")
        .join(positive_pairs_df, ["skeleton", "suggestion"], "left")
        .selectExpr(
            "skeleton",
            "suggestion",
            "is_missed",
            "edit",
            f"array({features_sql}) AS evidence",
            "coalesce(shared, IF(has_owner, 0D, NULL)) AS label",
        )
    )


def train_matcher(candidates_df: DataFrame) -> PipelineModel | None:
    """Fit the model to the labelled candidates, or return None if there are no positive examples.

    Class weights are balanced, regardless of how many similar names the warehouse contains.
    """
    counts_df = (
        candidates_df.dropna(subset="label").groupBy("evidence", "label").count()
    )
    training_df = checkpoint(
        counts_df.selectExpr("*", "count / sum(count) OVER (PARTITION BY label) w")
    )
    if training_df.filter("label = 1").isEmpty():
        return None
    hashing_tf = HashingTF(
        inputCol="evidence", outputCol="features", numFeatures=_NUM_FEATURES
    )
    classifier = LogisticRegression(
        weightCol="w", regParam=1e-3, standardization=False, tol=1e-3, maxIter=30
    )
    return Pipeline(stages=[hashing_tf, classifier]).fit(training_df)


def score_candidates(
    candidates_df: DataFrame, model: PipelineModel | None
) -> DataFrame:
    """Add a ``match_score`` column, which is null if ``model`` is None."""
    if model is None:
        return candidates_df.selectExpr("*", "double(NULL) AS match_score")
    score = F.round(vector_to_array("probability")[1], 4)
    return model.transform(candidates_df).select(
        *candidates_df.columns, score.alias("match_score")
    )
