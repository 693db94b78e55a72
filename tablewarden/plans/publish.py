"""Publishing job: a table written as one CSV file for the ingestion folder watcher."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.operators import clean
from tablewarden.schemas import CUSTOMERS
from tablewarden.session import new_run_folder
from tablewarden.sinks.csv_files import publish_csv as publish, read_published
from tablewarden.sources.tables import open_tables


def publish_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish raw_customers as one CSV file below the shared folder and read the file back."""
    customers = open_tables(spark, data_dir).raw_customers
    folder = f"{new_run_folder(spark, 'published')}/customers"
    path = publish(customers, folder, "clean")
    return read_published(spark, path, CUSTOMERS)


def publish_clean_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the usable rows of the three shop tables as CSV files below the shared folder; says what became of each key."""
    t = open_tables(spark, data_dir)
    return clean.publish_clean_data(t.raw_customers, t.raw_orders, t.raw_payments, new_run_folder(spark, "clean-data"))
