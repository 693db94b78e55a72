"""Catalog jobs: tables to govern, documentation coverage and governance freshness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import catalog, review
from tablewarden.sources.tables import open_tables


def table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualified names of every non-temporary catalog table."""
    return catalog.table_inventory(open_tables(spark, data_dir).catalog_tables)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column profile of a governed table (here the raw orders table)."""
    return catalog.table_profile(open_tables(spark, data_dir).raw_orders)


def comment_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing, empty, vague or candidate state of each table comment."""
    return catalog.comment_rules(open_tables(spark, data_dir).catalog_tables)


def comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment states counted per catalog and schema."""
    return catalog.comment_coverage(open_tables(spark, data_dir).catalog_tables)


def column_comment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each table's columns that carry a usable comment."""
    return catalog.column_comment_coverage(open_tables(spark, data_dir).catalog_columns)


def tables_never_governed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables no governance run has looked at."""
    t = open_tables(spark, data_dir)
    return catalog.tables_never_governed(t.catalog_tables, t.govern_actions)


def stale_governance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables not governed in the 30 days before the latest record, or never."""
    t = open_tables(spark, data_dir)
    return catalog.stale_governance(t.catalog_tables, t.govern_actions)


def table_governance_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog table: comment state, records, open proposals and the latest outcome after decisions."""
    t = open_tables(spark, data_dir)
    decided = review.decided_actions(t.govern_actions, t.review_decisions)
    return catalog.governance_overview(t.catalog_tables, decided)
