"""Record linkage across the person feeds and the warehouse, beyond exact name matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.feeds import parse_feed_records
from loadquay.functions.text import normal_form
from loadquay.operators.components import connected_components
from loadquay.operators.joins import deduplicate_by_key, union_all
from loadquay.operators.near_match import find_near_neighbours
from loadquay.operators.ordered import as_of_join
from loadquay.operators.parsing import with_column_computed_once
from loadquay.operators.skew import balanced_join
from loadquay.scratch import checkpoint, materialize
from loadquay.sources.lines import LINE_KEY
from loadquay.sources.tables import ENTRY_ORDER


def match_jobs_by_normalized_name(
    email_lines: DataFrame, people: DataFrame
) -> DataFrame:
    """Match each email record to its first job by exact name, falling back to normalized name.

    Distinct names are resolved first, so each spelling is normalized once and the records
    themselves are joined only once.
    """
    emails_df = parse_feed_records(email_lines, "email").select(
        *LINE_KEY, "name", "email"
    )
    entries_df = people.filter("name IS NOT NULL").select("name", "job", *ENTRY_ORDER)
    exact_df = materialize(deduplicate_by_key(entries_df, ["name"], ENTRY_ORDER))

    unmatched_df = emails_df.select("name").distinct().join(exact_df, "name", "anti")
    normalized_df = deduplicate_by_key(
        _with_normalized_name(exact_df).drop("name"), ["form"], ENTRY_ORDER
    )
    fallback_df = _with_normalized_name(unmatched_df).join(normalized_df, "form")

    lookup_df = exact_df.selectExpr("name", "job", "'exact' AS match_kind").unionByName(
        materialize(fallback_df.selectExpr("name", "job", "'normalized' AS match_kind"))
    )
    return balanced_join(emails_df, lookup_df, ["name"]).fillna({"match_kind": "none"})


def match_jobs_as_of_export(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    """Match each email record to the latest entry for its name as of the file's export time."""
    emails_df = parse_feed_records(email_lines, "email")
    matched_df = as_of_join(
        emails_df, people, "name", "exported_at", ENTRY_ORDER, ["job", "entry_id"]
    )
    return matched_df.select(*LINE_KEY, "name", "email", "job", "entry_id")


def suggest_name_corrections(email_lines: DataFrame, people: DataFrame) -> DataFrame:
    """Count warehouse names one edit from each unmatched name and suggest the first in sort order."""
    known_names_df = checkpoint(people.select("name").filter("name != ''").distinct())
    feed_names_df = (
        parse_feed_records(email_lines, "email")
        .select("name")
        .filter("name != ''")
        .distinct()
    )
    neighbours_df = find_near_neighbours(
        checkpoint(feed_names_df.join(known_names_df, "name", "anti")), known_names_df
    )
    return neighbours_df.groupBy("name").agg(
        F.expr("sum(candidates) AS candidates"), F.expr("min(suggestion) AS suggestion")
    )


def cluster_linked_contacts(
    email_lines: DataFrame, phone_lines: DataFrame
) -> DataFrame:
    """Cluster names that share an email or phone number, directly or transitively.

    Names that share a value are linked to the minimum name for that value rather than pairwise,
    so a common placeholder value adds only one edge per name.
    """
    feed_dfs = [
        parse_feed_records(lines, "value").selectExpr(
            "name", f"'{contact_type}' AS kind", "value"
        )
        for contact_type, lines in (("email", email_lines), ("phone", phone_lines))
    ]
    contacts_df = materialize(union_all(feed_dfs).filter("name != ''").distinct())
    shared_values_df = (
        contacts_df.filter("value != ''")
        .groupBy("kind", "value")
        .agg(F.expr("min(name) AS hub"), F.expr("count(*) AS holders"))
        .filter("holders > 1")
    )
    edges_df = balanced_join(contacts_df, shared_values_df, ["kind", "value"], "inner")
    components_df = connected_components(edges_df.selectExpr("name AS a", "hub AS b"))
    clusters_df = components_df.groupBy("component").agg(
        F.expr("min(node) AS group_name"), F.expr("count(*) AS group_size")
    )
    linked_df = balanced_join(
        components_df, clusters_df, ["component"]
    ).withColumnRenamed("node", "name")
    return (
        contacts_df.select("name")
        .distinct()
        .join(linked_df, "name", "left")
        .selectExpr(
            "name",
            "coalesce(group_name, name) AS group_name",
            "coalesce(group_size, 1) AS group_size",
        )
    )


def _with_normalized_name(df: DataFrame) -> DataFrame:
    return with_column_computed_once(df, "form", normal_form(F.col("name"))).filter(
        "form != ''"
    )
