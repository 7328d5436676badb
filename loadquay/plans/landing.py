"""Plans that route, validate and ingest landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadquay.jobs.batches import REJECTS_TABLE
from loadquay.jobs.ingest import ingest_folder
from loadquay.jobs.replay import replay_rejects
from loadquay.jobs.resume import ingest_pending, get_ledger_with_row_counts
from loadquay.jobs.targets import unpivot_targets
from loadquay.operators.headers import bind_by_header
from loadquay.operators.routing import route_files
from loadquay.reports import deliveries, lines, loads, schemas
from loadquay.scratch import materialize, create_scratch_dataset
from loadquay.sinks.tables import replace_table
from loadquay.sources.tables import (
    read_landed,
    read_table,
    read_tables,
    table_path,
    register_table_view,
)


def route_manifest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source path and target table for each file in each run."""
    return route_files(read_table(spark, data_dir, "file_manifest"))


def resolve_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns that ingestion would create for the files in the manifest.

    Tables missing from the schema registry are written to the ``unregistered_tables`` report.
    """
    manifest, registry = read_tables(
        spark, data_dir, "file_manifest", "schema_registry"
    )
    report_table = f"{create_scratch_dataset(spark, 'schemas')}.unregistered_tables"
    replace_table(schemas.find_unregistered_tables(manifest, registry), report_table)
    return schemas.describe_target_schemas(manifest, registry)


def ingest_run_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which runs would abort and how many files each run is missing."""
    tables = read_tables(
        spark, data_dir, "file_manifest", "landing_lines", "schema_registry"
    )
    return deliveries.check_run_readiness(*tables)


def manifest_landing_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that would never be loaded or would be loaded more than once."""
    return deliveries.find_landing_gaps(
        *read_tables(spark, data_dir, "file_manifest", "landing_lines")
    )


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report delivery volume per table and export day, and how much arrived over a day late."""
    return deliveries.count_late_deliveries(
        read_table(spark, data_dir, "landing_lines")
    )


def find_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List files that duplicate an earlier file, so that they are not appended again."""
    return deliveries.find_duplicate_files(read_table(spark, data_dir, "landing_lines"))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lines with the wrong field count to a quarantine table and return it."""
    table = f"{create_scratch_dataset(spark, 'landing')}.quarantine"
    replace_table(lines.find_malformed_lines(*read_landed(spark, data_dir)), table)
    return spark.table(table)


def repair_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble records split across two lines by a newline inside a quoted field."""
    return lines.rejoin_multiline_records(*read_landed(spark, data_dir))


def salvage_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair lines rejected only because of tab delimiters or trailing commas."""
    return lines.repair_malformed_lines(*read_landed(spark, data_dir))


def find_repeated_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headers repeated mid-file, which would load as rows of default values."""
    return lines.detect_repeated_headers(*read_landed(spark, data_dir))


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's lines by ingestion outcome; the counts sum to the file's total."""
    return lines.reconcile_line_counts(*read_landed(spark, data_dir))


def header_drift_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files whose columns have drifted from the schema, which ingestion maps by position."""
    return schemas.detect_header_drift(*read_landed(spark, data_dir))


def bind_fields_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map fields to columns using each file's header, tolerating reordered or added columns.

    Lines that cannot be mapped are recorded in the ``skipped_lines`` report.
    """
    binding = bind_by_header(*read_landed(spark, data_dir))
    replace_table(
        binding.skipped, f"{create_scratch_dataset(spark, 'landing')}.skipped_lines"
    )
    return binding.bound


def propose_registry_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer registry entries for the unregistered tables that cause runs to abort."""
    return schemas.infer_registry_entries(*read_landed(spark, data_dir))


def ingest_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest one table from the manifest, stop, then resume to ingest the rest.

    Returns the ledger with actual table row counts to show that each load ran exactly once.
    """
    dataset = create_scratch_dataset(spark, "resumed")
    job_args = (
        register_table_view(spark, data_dir, "file_manifest"),
        register_table_view(spark, data_dir, "schema_registry"),
        dataset,
        table_path(data_dir, "landing_lines"),
    )
    ingest_pending(spark, *job_args, max_tables=1)
    ingest_pending(spark, *job_args)
    return get_ledger_with_row_counts(spark, dataset)


def evolve_target_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed files, then the revised files using the revised registry.

    Returns the final tables unpivoted to one row per value. A table whose revised schema is
    incompatible keeps only its first load.
    """
    dataset = create_scratch_dataset(spark, "evolved")
    targets = {}
    inputs = [
        ("landing_lines", "schema_registry"),
        ("revised_lines", "revised_registry"),
    ]
    for load_no, (lines_table, registry_table) in enumerate(inputs, start=1):
        path = table_path(data_dir, lines_table)
        registry_view = register_table_view(spark, data_dir, registry_table)
        loaded_targets = ingest_folder(
            spark, path, registry_view, dataset, load_no, skip_conflicts=True
        )
        targets |= {target.table_name: target for target in loaded_targets}
    cells = unpivot_targets(spark, dataset, list(targets.values()))
    return cells.selectExpr("int(run_id) AS load_no", "* EXCEPT (run_id)")


def replay_quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected lines, replay them with the revised registry, and report each outcome.

    Replayed lines go to a separate dataset, since revised types may conflict with existing columns.
    """
    landed_dataset = create_scratch_dataset(spark, "landed")
    replay_dataset = create_scratch_dataset(spark, "replayed")
    original_registry, revised_registry = (
        register_table_view(spark, data_dir, f"{prefix}_registry")
        for prefix in ("schema", "revised")
    )
    ingest_folder(
        spark, table_path(data_dir, "landing_lines"), original_registry, landed_dataset
    )
    quarantined = materialize(spark.table(f"{landed_dataset}.{REJECTS_TABLE}"))
    replay_rejects(spark, revised_registry, landed_dataset, replay_dataset)
    return loads.get_replay_outcomes(quarantined, landed_dataset, replay_dataset)
