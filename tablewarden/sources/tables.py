"""Reading the governed tables from a folder of parquet files.

A data folder holds one ``<name>.parquet`` per table. Reads are lazy: Catalyst
prunes the columns a query does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewarden.session import use_utc


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


@dataclass(frozen=True)
class Tables:
    """Named access to the tables of one data folder."""

    spark: SparkSession
    data_dir: str

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)


def open_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Tables of ``data_dir``; the session is pinned to UTC since they hold UTC instants."""
    use_utc(spark)
    return Tables(spark, data_dir)
