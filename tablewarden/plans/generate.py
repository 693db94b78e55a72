"""Generator jobs: repeatable orders for the known customers and payments for the known orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import generate
from tablewarden.sources.tables import open_tables

DEFAULT_SEED = 0
DEFAULT_AS_OF = "2027-01-01 00:00:00"


def generate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """1,000 orders placed by the customers of raw_customers in the year before the as-of time."""
    customers = open_tables(spark, data_dir).raw_customers
    return generate.generate_orders(customers, count=1000, seed=DEFAULT_SEED, as_of=DEFAULT_AS_OF)


def generate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment events for every order of raw_orders."""
    return generate.generate_payments(open_tables(spark, data_dir).raw_orders, seed=DEFAULT_SEED)
