"""Jobs that build contact tables from the email, phone, address and job feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadquay.feeds import parse_feed_records
from loadquay.operators.cogroup import CogroupInput, cogroup_pages
from loadquay.operators.joins import merge_feeds
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import LINE_ORDER, scan_lines
from loadquay.sources.tables import ENTRY_ORDER


def merge_contacts(
    spark: SparkSession,
    email_path: str,
    phone_path: str,
    address_path: str,
    output_table: str,
    headerless: bool = False,
) -> None:
    """Overwrite a table with one row per name, containing its first phone and first address.

    Only the names are used from the email feed.
    """
    feeds = [
        _read_feed(spark, email_path, "email", headerless).select("name"),
        _read_feed(spark, phone_path, "phone", headerless),
        _read_feed(spark, address_path, "address", headerless),
    ]
    replace_table(
        merge_feeds(feeds, "name", ["phone", "address"], LINE_ORDER), output_table
    )


def build_master(
    spark: SparkSession,
    email_path: str,
    phone_path: str,
    address_path: str,
    job_path: str,
    people_table: str,
    output_table: str,
) -> None:
    """Overwrite a table with the latest non-empty email, phone, address and job for each name.

    Only names present in the feeds are included. A missing email or job falls back to the latest
    value in the warehouse table.
    """
    paths = {
        "email": email_path,
        "phone": phone_path,
        "address": address_path,
        "job": job_path,
    }
    feeds = [
        _read_feed(spark, path, value_col).selectExpr(
            "name",
            f"nullif({value_col}, '') AS {value_col}",
            "true AS fed",
            *LINE_ORDER,
        )
        for value_col, path in paths.items()
    ]
    fallback_df = spark.table(people_table).selectExpr(
        "name", "nullif(email, '') AS email", "nullif(job, '') AS job", *ENTRY_ORDER
    )
    # Warehouse rows have no export timestamp, so they sort before all feed records.
    order_by = [*LINE_ORDER, *ENTRY_ORDER]
    merged_df = merge_feeds(
        [*feeds, fallback_df], "name", [*paths, "fed"], order_by, last=True
    )
    replace_table(merged_df.filter("fed AND name != ''").drop("fed"), output_table)


def store_phone_address_groups(
    spark: SparkSession,
    phone_path: str,
    address_path: str,
    output_table: str,
    page_size: int = 10_000,
) -> None:
    """Overwrite a table with sorted ``phones`` and ``addresses`` arrays grouped by name.

    Each group is one row, unless it exceeds ``page_size`` elements and is paginated across rows.
    """
    inputs = {
        "phones": CogroupInput(
            _read_feed(spark, phone_path, "phone"), F.struct("phone")
        ),
        "addresses": CogroupInput(
            _read_feed(spark, address_path, "address"), F.struct("address")
        ),
    }
    replace_table(cogroup_pages(inputs, "name", page_size=page_size), output_table)


def _read_feed(
    spark: SparkSession, path: str, value_col: str, headerless: bool = False
) -> DataFrame:
    return parse_feed_records(scan_lines(spark, path, headerless=headerless), value_col)
