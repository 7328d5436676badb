"""Plans that train a model on the input data and apply it to the same data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loadquay.learning.deliveries import detect_anomalous_deliveries
from loadquay.learning.file_router import suggest_tables
from loadquay.learning.name_matcher import fuzzy_match_records
from loadquay.sources.tables import read_landed, read_tables


def learn_file_router(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each misnamed file's target table with a model trained on correctly named files."""
    return suggest_tables(*read_landed(spark, data_dir))


def learn_name_matcher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up jobs for email records by fuzzy matching their names against the warehouse."""
    return fuzzy_match_records(*read_tables(spark, data_dir, "email_lines", "people"))


def learn_unusual_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers among each table's files and report which features are anomalous."""
    return detect_anomalous_deliveries(*read_landed(spark, data_dir))
