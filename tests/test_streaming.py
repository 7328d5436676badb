"""Tests that streaming output matches batch output across micro-batch boundaries and restarts."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from loadquay.jobs.batches import REJECTS_TABLE
from loadquay.jobs.targets import unpivot_targets, get_existing_targets
from loadquay.plans.statements import load_statements
from loadquay.sinks.incremental import BATCH_COLUMN
from loadquay.sources.tables import table_path, register_table_view
from loadquay.streaming import landing, people, runner
from loadquay.streaming.runner import StreamOptions
from tests.support import assert_matches_sql, assert_rows, run_select


@pytest.fixture
def run_in_pieces(spark, monkeypatch, odd_dir, tmp_path):
    """Run a streaming job over two micro-batches, injecting a failure after the first write."""

    def write_input_batch(tables, batch_index):
        for table in tables:
            arrow_table = pq.read_table(table_path(odd_dir, table))
            (tmp_path / table).mkdir(exist_ok=True)
            batch = arrow_table.take(list(range(batch_index, arrow_table.num_rows, 2)))
            pq.write_table(batch, tmp_path / table / f"{batch_index}.parquet")

    def start_failing_stream(stream_df, output_mode, write, options):
        def write_then_fail(batch_df, batch_name):
            write(batch_df, batch_name)
            raise InterruptedError("planned stop")

        return runner.start_stream(stream_df, output_mode, write_then_fail, options)

    def run(job, tables, *args):
        def run_once():
            paths = [str(tmp_path / table) for table in tables]
            options = StreamOptions(checkpoint=str(tmp_path / "state"))
            job(spark, *paths, *args, options).awaitTermination()

        write_input_batch(tables, 0)
        with monkeypatch.context() as patch:
            patch.setattr(f"{job.__module__}.start_stream", start_failing_stream)
            with pytest.raises(StreamingQueryException, match="planned stop"):
                run_once()
        write_input_batch(tables, 1)
        run_once()
        run_once()
        assert len(list(Path(tmp_path, "state", "commits").glob("[0-9]*"))) == 2

    return run


def assert_table_matches_sql(spark, table, input_dir, plan_name):
    assert_matches_sql(
        spark.table(table).drop(BATCH_COLUMN), input_dir, load_statements()[plan_name]
    )


def test_ingest_loads_or_rejects_each_line_exactly_once(
    spark, run_in_pieces, odd_dir, dataset
):
    registry_view = register_table_view(spark, odd_dir, "schema_registry")
    run_in_pieces(landing.stream_ingest, ["landing_lines"], registry_view, dataset)
    unpivoted_df = unpivot_targets(
        spark, dataset, get_existing_targets(spark.table(registry_view), dataset)
    )
    assert_matches_sql(
        unpivoted_df.drop("run_id"), odd_dir, load_statements()["stream_ingest_landing"]
    )
    expected_rejects_sql = """
        SELECT file_name, line_no, CASE WHEN names IS NULL THEN 'unregistered' ELSE 'malformed' END
        FROM data_lines LEFT JOIN registered USING (table_name)
        WHERE feed = 'landing' AND len(fields) IS DISTINCT FROM len(names)"""
    rejects_df = spark.table(f"{dataset}.{REJECTS_TABLE}").select(
        "file_name", "line_no", "reason"
    )
    assert_rows(rejects_df, run_select(odd_dir, expected_rejects_sql))


def test_reject_rates_do_not_double_count_lines(spark, run_in_pieces, odd_dir, dataset):
    registry_view = register_table_view(spark, odd_dir, "schema_registry")
    run_in_pieces(
        landing.stream_reject_rates, ["landing_lines"], registry_view, f"{dataset}.t"
    )
    assert_table_matches_sql(spark, f"{dataset}.t", odd_dir, "stream_reject_rate_daily")


def test_enriched_emails_are_appended_exactly_once(
    spark, run_in_pieces, odd_dir, dataset, any_size
):
    people_view = register_table_view(spark, odd_dir, "people")
    run_in_pieces(people.stream_enrich, ["email_lines"], people_view, f"{dataset}.t")
    assert_table_matches_sql(spark, f"{dataset}.t", odd_dir, "stream_enrich_emails")


def test_late_arriving_record_does_not_overwrite_newer_job(
    spark, run_in_pieces, odd_dir, dataset
):
    run_in_pieces(people.stream_latest_jobs, ["job_lines"], f"{dataset}.t")
    assert_table_matches_sql(spark, f"{dataset}.t", odd_dir, "stream_upsert_latest_job")


def test_deduplicates_across_micro_batches(spark, run_in_pieces, odd_dir, dataset):
    run_in_pieces(people.stream_new_entries, ["people"], f"{dataset}.t")
    assert_table_matches_sql(
        spark, f"{dataset}.t", odd_dir, "stream_drop_repeated_entries"
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
