"""Streaming enrichment and merging of the person feeds.

No job sets a watermark: lines can arrive days late and must not be dropped. Record precedence is
based on export time and position in the file, so results do not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loadquay.feeds import parse_feed_records, parse_email_lines
from loadquay.jobs.enrich import query_jobs
from loadquay.operators.joins import merge_feeds, deduplicate_by_key
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize
from loadquay.sinks.incremental import (
    append_once,
    compact_earlier_batches,
    upsert_merge_on_read,
)
from loadquay.sources.lines import LINE_ORDER, LINE_SCHEMA
from loadquay.sources.tables import PEOPLE_SCHEMA
from loadquay.streaming.runner import StreamOptions, read_stream, start_stream


def stream_enrich(
    spark: SparkSession,
    lines_path: str,
    jobs_table: str,
    output_table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Append incoming email records, enriched with the job from each name's first warehouse entry.

    The warehouse table is deduplicated by name once, at startup.
    """
    jobs, order_by = query_jobs(spark, jobs_table)
    first_jobs = materialize(
        deduplicate_by_key(jobs, ["name"], order_by).selectExpr(
            "name", "job", "true AS matched"
        )
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        enriched = balanced_join(batch_df, first_jobs, ["name"]).fillna(
            {"matched": False}
        )
        append_once(enriched, output_table, batch_name)
        compact_earlier_batches(spark, output_table, batch_name)

    emails = parse_email_lines(read_stream(spark, lines_path, LINE_SCHEMA, options))
    return start_stream(emails, "append", write_batch, options)


def stream_latest_jobs(
    spark: SparkSession, lines_path: str, output_table: str, options: StreamOptions
) -> StreamingQuery:
    """Maintain a table of the latest job and the line count for each name."""
    latest_jobs = (
        parse_feed_records(read_stream(spark, lines_path, LINE_SCHEMA, options), "job")
        .groupBy("name")
        .agg(
            F.max(F.struct(*LINE_ORDER, "job")).alias("newest"),
            F.expr("count(*) AS line_count"),
        )
        .select(
            "name", "newest.job", "newest.exported_at", "newest.file_name", "line_count"
        )
    )
    return _upsert_changed_names(latest_jobs, output_table, options)


def stream_contacts(
    spark: SparkSession,
    email_path: str,
    phone_path: str,
    address_path: str,
    output_table: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Maintain a table of each name's first email, phone and address, regardless of arrival order.

    The feeds are unioned and aggregated instead of joined, so the state is one row per name.
    """
    paths = {"email": email_path, "phone": phone_path, "address": address_path}
    feeds = [
        parse_feed_records(read_stream(spark, path, LINE_SCHEMA, options), value_column)
        for value_column, path in paths.items()
    ]
    contacts = merge_feeds(feeds, "name", list(paths), LINE_ORDER)
    return _upsert_changed_names(contacts, output_table, options)


def stream_new_entries(
    spark: SparkSession, entries_path: str, output_table: str, options: StreamOptions
) -> StreamingQuery:
    """Append warehouse entries deduplicated by ``entry_id``, no matter how late retries arrive."""

    # Streaming dropDuplicates has no map-side combine, so all duplicates of an entry would be
    # shuffled to one task. Deduplicate within each Arrow batch first to avoid that skew.
    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(
                batch["entry_id"].to_numpy(), return_index=True
            )
            yield batch.take(first_indices)

    entries = read_stream(spark, entries_path, PEOPLE_SCHEMA, options)
    deduped = entries.mapInArrow(deduplicate_batches, entries.schema).dropDuplicates(
        ["entry_id"]
    )

    def write_batch(batch_df: DataFrame, batch_name: str) -> None:
        if not append_once(batch_df, output_table, batch_name):
            # A batch already written before a restart must still be evaluated to commit its state.
            batch_df.write.format("noop").mode("append").save()
        compact_earlier_batches(spark, output_table, batch_name)

    return start_stream(deduped, "append", write_batch, options)


def _upsert_changed_names(
    df: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    # Update mode emits the full current row for each changed name, so the upsert is idempotent.
    def write_batch(batch_df: DataFrame, _batch_name: str) -> None:
        upsert_merge_on_read(batch_df, table, ["name"])

    return start_stream(df, "update", write_batch, options)
