"""Landing-file jobs over the table of landing file lines."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import landing, recovery
from tablewarden.session import new_run_folder
from tablewarden.sources.tables import open_tables

log = logging.getLogger(__name__)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing file: entity, glob match, header check and data line count."""
    return landing.file_checks(open_tables(spark, data_dir).landing_lines)


def landing_line_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine report of bad data lines in ingestible landing files."""
    return landing.landing_line_errors(open_tables(spark, data_dir).landing_lines)


def conform_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines conformed without failing, naming the fields that did not convert; bad rows are stored apart."""
    conformed = landing.conform_order_lines(open_tables(spark, data_dir).landing_lines)
    return landing.store_apart(conformed, new_run_folder(spark, "conformed-orders"))


def recover_refused_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish refused files with reordered columns anew, below the shared folder; returns their rows.

    Refused files that can't be recovered are stored beside them, with what is wrong in their headers.
    """
    lines, folder = open_tables(spark, data_dir).landing_lines, new_run_folder(spark, "recovered")
    recovery.publish_recovered(lines, f"{folder}/landing")
    recovery.refused_files(lines).where("not recoverable").write.parquet(f"{folder}/unrecoverable")
    log.info("recovered files and the report on the others are in %s", folder)
    return recovery.recovered_rows(lines)
