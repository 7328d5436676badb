"""Plans that join the person feeds and the warehouse by name, or report on join key quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadquay.feeds import parse_feed_records, extract_names
from loadquay.jobs.contacts import build_master, store_phone_address_groups
from loadquay.operators.cogroup import (
    CogroupInput,
    cogroup,
    cogroup_pages,
    key_by,
    unnest_first,
)
from loadquay.operators.joins import left_join_first, deduplicate_by_key
from loadquay.operators.parsing import parse_csv_records
from loadquay.reports import join_keys, matching
from loadquay.scratch import create_scratch_dataset
from loadquay.sources.lines import LINE_KEY, LINE_ORDER
from loadquay.sources.tables import (
    ENTRY_ORDER,
    read_table,
    read_tables,
    table_path,
    register_table_view,
)


def key_people_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert warehouse records to (name, record) pairs for key-value stores."""
    return key_by(read_table(spark, data_dir, "people"), "name")


def first_record_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate warehouse records by name, keeping the one a first-match join would use."""
    first_records = deduplicate_by_key(
        read_table(spark, data_dir, "people"), ["name"], ENTRY_ORDER
    )
    return first_records.select("name", "entry_id", "job", "email", "loaded_at")


def left_join_first_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join staff to the first warehouse record per name, overwriting job and adding email."""
    lines, people = read_tables(spark, data_dir, "staff_lines", "people")
    fields = ["id", "name", "job"]
    staff = parse_csv_records(lines, fields).selectExpr(
        *LINE_KEY, *(f"nullif({name}, '') AS {name}" for name in fields)
    )
    return left_join_first(
        staff, people, "name", ENTRY_ORDER, matched="matched", values=["job", "email"]
    )


def cogroup_contact_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup emails, phones and addresses into one row per name, with values oldest first."""
    return cogroup(_read_contact_sides(spark, data_dir), "name", LINE_ORDER)


def cogroup_contact_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cogroup contact details by name into pages of 1,000, so each row fits in task memory."""
    return cogroup_pages(
        _read_contact_sides(spark, data_dir), "name", LINE_ORDER, page_size=1_000
    )


def unnest_stored_cogroups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write phone and address cogroups, then pair each phone with its group's first address."""
    table = f"{create_scratch_dataset(spark, 'contacts')}.contact_groups"
    paths = [table_path(data_dir, name) for name in ("phone_lines", "address_lines")]
    store_phone_address_groups(spark, *paths, table)
    return unnest_first(spark.table(table), "name", source="phones", join="addresses")


def build_contact_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the current email, phone, address and job of every name in the feeds."""
    table = f"{create_scratch_dataset(spark, 'contacts')}.contact_master"
    paths = [
        table_path(data_dir, f"{feed}_lines")
        for feed in ("email", "phone", "address", "job")
    ]
    build_master(spark, *paths, register_table_view(spark, data_dir, "people"), table)
    return spark.table(table)


def enrich_normalized_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich email records, falling back to names normalized for case, spacing and Unicode form."""
    return matching.match_jobs_by_normalized_name(
        *_read_emails_and_people(spark, data_dir)
    )


def enrich_as_of_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich email records with the job as of export time, unaffected by later loads."""
    return matching.match_jobs_as_of_export(*_read_emails_and_people(spark, data_dir))


def suggest_near_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest corrections for unmatched names that look like single-character typos."""
    return matching.suggest_name_corrections(*_read_emails_and_people(spark, data_dir))


def link_contacts_transitively(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster name variants that are transitively linked by shared emails and phones."""
    return matching.cluster_linked_contacts(
        *read_tables(spark, data_dir, "email_lines", "phone_lines")
    )


def join_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many names would match and how many rows an inner join would produce."""
    return join_keys.compute_join_coverage(*_read_emails_and_people(spark, data_dir))


def lookup_miss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names to add to the warehouse before a strict lookup can succeed."""
    return join_keys.find_lookup_misses(*_read_emails_and_people(spark, data_dir))


def ambiguous_match_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List names with multiple distinct jobs, of which a first-match join keeps only one."""
    return join_keys.find_ambiguous_matches(*_read_emails_and_people(spark, data_dir))


def hot_join_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the 100 most frequent names to expose hot keys such as placeholder values."""
    return join_keys.rank_largest_groups(*_read_emails_and_people(spark, data_dir))


def approx_hot_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names on at least 0.2% of the email lines, using a sketch instead of exact counts."""
    return join_keys.estimate_frequent_names(
        extract_names(read_table(spark, data_dir, "email_lines"))
    )


def approx_join_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the name overlap between each pair of sources without the cost of a join."""
    feeds = ("address_lines", "email_lines", "job_lines", "phone_lines")
    sources = {
        feed: parse_feed_records(read_table(spark, data_dir, feed), "value")
        for feed in feeds
    }
    return join_keys.estimate_name_overlaps(
        {**sources, "people": read_table(spark, data_dir, "people")}
    )


def _read_emails_and_people(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "email_lines", "people")


def _read_contact_sides(spark: SparkSession, data_dir: str) -> dict[str, CogroupInput]:
    feeds_by_column = {"emails": "email", "phones": "phone", "addresses": "address"}
    return {
        column: CogroupInput(
            parse_feed_records(read_table(spark, data_dir, f"{feed}_lines"), feed), feed
        )
        for column, feed in feeds_by_column.items()
    }
