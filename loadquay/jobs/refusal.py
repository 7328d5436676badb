"""File-level validation: reject an entire file if any of its lines is invalid."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadquay.errors import RefusedInputError
from loadquay.operators.skew import balanced_join
from loadquay.sinks.tables import replace_table
from loadquay.sources.lines import SCAN_POSITION, Renumber

logger = logging.getLogger(__name__)


def reject_invalid_files(
    records: DataFrame,
    error: Column,
    renumber: Renumber,
    output_table: str,
    strict: bool,
) -> DataFrame:
    """Drop all records from files that contain a line with a non-null ``error``.

    Rejected files are listed in ``<output_table>_refused`` with their invalid line count and first
    error. With ``strict``, any rejected file raises ``RefusedInputError`` instead.
    """
    report_table = f"{output_table}_refused"
    invalid_lines = renumber(
        records.select(*SCAN_POSITION, error.alias("problem")).dropna()
    )
    replace_table(
        invalid_lines.groupBy("file_name").agg(
            F.expr("count(*) AS bad_lines"),
            F.expr("min(line_no) AS first_bad_line_no"),
            F.expr("min_by(problem, line_no) AS problem"),
        ),
        report_table,
    )
    rejected_files = records.sparkSession.table(report_table)
    example = rejected_files.first()
    if example is None:
        return records
    message = (
        f"{example.file_name}, line {example.first_bad_line_no}: {example.problem}; "
        f"{report_table} lists all refused files"
    )
    if strict:
        raise RefusedInputError(message)
    logger.warning(message)
    return balanced_join(
        records, rejected_files.select("file_name"), ["file_name"], "anti"
    )
