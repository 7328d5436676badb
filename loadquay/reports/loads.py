"""Reports on ingest outcomes, computed from a dataset's stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadquay.functions.delimited import csv_fields
from loadquay.jobs.batches import REJECTS_TABLE, WARNINGS_TABLE
from loadquay.jobs.ingest import ABORTED_TABLE, MISSING_TABLE
from loadquay.jobs.targets import read_lineage, get_existing_targets
from loadquay.operators.routing import route_files
from loadquay.operators.skew import balanced_join
from loadquay.scratch import materialize
from loadquay.sources.lines import LINE_IDENTITY

_LOAD_KEY = ["run_id", "file_name"]


def summarize_load_outcomes(
    manifest: DataFrame, registry: DataFrame, dataset: str
) -> DataFrame:
    """Summarize the load outcome per run and file name after the manifest has been ingested.

    ``status`` is ``aborted``, ``missing`` or ``loaded``. ``rows_appended`` and ``malformed_lines``
    cover that load only, while ``table_rows`` is the target table's total row count.
    """
    spark = manifest.sparkSession
    table_names = [
        target.table_name for target in get_existing_targets(registry, dataset)
    ]
    lineage_df = read_lineage(spark, dataset, table_names)
    load_counts_df = materialize(
        lineage_df.groupBy("table_name", *_LOAD_KEY).agg(F.expr("count(*) AS appended"))
    )
    table_counts_df = load_counts_df.groupBy("table_name").agg(
        F.expr("sum(appended) AS size")
    )
    rejects_df = spark.table(f"{dataset}.{REJECTS_TABLE}")
    missing_df = spark.table(f"{dataset}.{MISSING_TABLE}")
    loads_df = (
        route_files(manifest)
        .join(spark.table(f"{dataset}.{ABORTED_TABLE}"), "run_id", "left")
        .join(
            missing_df.selectExpr(*_LOAD_KEY, "path", "true AS missing"),
            [*_LOAD_KEY, "path"],
            "left",
        )
        .join(load_counts_df.drop("table_name"), _LOAD_KEY, "left")
        .join(
            rejects_df.groupBy(*_LOAD_KEY).agg(F.expr("count(*) AS rejected")),
            _LOAD_KEY,
            "left",
        )
    )
    return balanced_join(loads_df, table_counts_df, ["table_name"]).selectExpr(
        *_LOAD_KEY,
        "table_name",
        """CASE WHEN blocking_table IS NOT NULL THEN 'aborted'
                WHEN missing THEN 'missing' ELSE 'loaded' END AS status""",
        "coalesce(appended, 0) AS rows_appended",
        "coalesce(rejected, 0) AS malformed_lines",
        "coalesce(size, 0) AS table_rows",
    )


def get_replay_outcomes(
    quarantined_lines: DataFrame, dataset: str, target_dataset: str
) -> DataFrame:
    """Return the outcome of each line that was quarantined before a replay.

    ``outcome`` is ``loaded`` or the reason the line is still quarantined. Loaded lines also
    include their ``field_values`` and a count of ``defaulted_values``.
    """
    spark = quarantined_lines.sparkSession
    join_keys = list(LINE_IDENTITY)
    rejects_df = spark.table(f"{dataset}.{REJECTS_TABLE}")
    reject_reasons_df = rejects_df.groupBy(join_keys).agg(F.expr("min(reason) AS held"))
    # A replay that loads nothing creates no table in its target dataset.
    target_exists = spark.catalog.tableExists(f"{target_dataset}.{WARNINGS_TABLE}")
    warnings_df = spark.table(
        f"{target_dataset if target_exists else dataset}.{WARNINGS_TABLE}"
    )
    default_counts_df = warnings_df.groupBy(join_keys).agg(
        F.expr("count(DISTINCT column_name) AS defaults")
    )
    is_loaded = F.isnull("held")
    return (
        quarantined_lines.join(reject_reasons_df, join_keys, "left")
        .join(default_counts_df, join_keys, "left")
        .select(
            "file_name",
            "line_no",
            "table_name",
            "reason",
            F.expr("coalesce(held, 'loaded') AS outcome"),
            F.when(is_loaded, csv_fields(F.col("line"))).alias("field_values"),
            F.when(is_loaded, F.expr("int(coalesce(defaults, 0))")).alias(
                "defaulted_values"
            ),
        )
    )
