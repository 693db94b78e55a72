"""Integrity and data-quality jobs over the raw shop tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import integrity, quality
from tablewarden.sources.tables import open_tables


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose customer does not exist."""
    t = open_tables(spark, data_dir)
    return integrity.orphan_orders(t.raw_orders, t.raw_customers)


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments whose order does not exist."""
    t = open_tables(spark, data_dir)
    return integrity.orphan_payments(t.raw_payments, t.raw_orders)


def orphan_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A repeatable sample of at most twenty orphan orders."""
    t = open_tables(spark, data_dir)
    return integrity.orphan_sample(t.raw_orders, t.raw_customers)


def integrity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and orphan counts of both foreign keys."""
    t = open_tables(spark, data_dir)
    return integrity.integrity_summary(t.raw_customers, t.raw_orders, t.raw_payments)


def integrity_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's two check rows (``stop_on_orphans`` raises on failure)."""
    t = open_tables(spark, data_dir)
    return integrity.integrity_checks(t.raw_customers, t.raw_orders, t.raw_payments)


def stop_on_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gate's two check rows; with orphans it prints them and a sample, then raises ``IntegrityError``."""
    t = open_tables(spark, data_dir)
    return integrity.integrity_gate(t.raw_customers, t.raw_orders, t.raw_payments)


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys repeated in the raw tables and whether their copies are identical."""
    t = open_tables(spark, data_dir)
    return quality.duplicate_keys(t.raw_customers, t.raw_orders, t.raw_payments)


def payment_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose payment events break a generator rule."""
    t = open_tables(spark, data_dir)
    return quality.payment_rule_violations(t.raw_payments, t.raw_orders)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: payment events, latest payment status, amount paid."""
    t = open_tables(spark, data_dir)
    return quality.order_payment_summary(t.raw_orders, t.raw_payments)


def dense_payment_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consecutive payment ids from 1000 in order, event-time order."""
    return quality.dense_payment_ids(open_tables(spark, data_dir).raw_payments)
