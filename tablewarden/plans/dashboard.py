"""Dashboard and action-log report jobs: each reads the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import periods, report, sampling
from tablewarden.session import new_run_folder
from tablewarden.sources.tables import open_tables


def governance_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole action log as the dashboard's data set."""
    return report.governance_scan(open_tables(spark, data_dir).govern_actions)


def status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per status per UTC hour."""
    return report.status_counts(open_tables(spark, data_dir).govern_actions, "hour")


def status_by_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per status per UTC minute (the unit the status chart is titled with)."""
    return report.status_counts(open_tables(spark, data_dir).govern_actions, "minute")


def tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct governed tables per UTC day."""
    return report.tables_by_day(open_tables(spark, data_dir).govern_actions)


def approx_tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based estimate of distinct governed tables per UTC day."""
    return report.approx_tables_by_day(open_tables(spark, data_dir).govern_actions)


def tables_latest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct governed tables on the latest day with records."""
    return report.tables_latest_day(open_tables(spark, data_dir).govern_actions)


def score_grades_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per review-screen score grade per UTC day."""
    return report.score_grades_by_day(open_tables(spark, data_dir).govern_actions)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests per UTC day by kind of error."""
    return report.error_breakdown(open_tables(spark, data_dir).govern_actions)


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per governance run."""
    return report.run_summary(open_tables(spark, data_dir).govern_actions)


def latest_action_per_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most recent action record of every governed table."""
    return report.latest_action_per_table(open_tables(spark, data_dir).govern_actions)


def repeated_proposals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical proposals made two or more times for the same table."""
    return report.repeated_proposals(open_tables(spark, data_dir).govern_actions)


def score_quantiles_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate daily median and 90th percentile of usable scores."""
    return report.score_quantiles_by_day(open_tables(spark, data_dir).govern_actions)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable one-percent sample of action records for manual checks."""
    return sampling.audit_sample(open_tables(spark, data_dir).govern_actions, fraction=0.01, seed=0)


def tables_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tables per week and month, from daily summaries stored below the shared folder."""
    path = new_run_folder(spark, "day-summaries")
    periods.store_day_summaries(open_tables(spark, data_dir).govern_actions, path)
    return periods.tables_by_period(periods.read_day_summaries(spark, path))
