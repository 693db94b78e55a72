"""Distinct governed tables over any range of days, from stored daily summaries.

A day's summary is its number of records and a sketch of its table names. Sketches
merge without counting a table twice, so a week, a month or any other range is
answered from one small row per day; the action log isn't read again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.time import utc_floor

SUMMARIES = "day date, record_count bigint, tables binary, stored_at timestamp"

# 2^14 registers: a standard error below 1%.
SKETCH_BITS = 14


def store_day_summaries(actions: DataFrame, path: str) -> None:
    """Summarize the days of ``actions`` and add them to the stored summaries, where they replace earlier ones.

    Pass all records of the days that got new ones; other days keep their summary.
    """
    per_day = actions.groupBy(utc_floor("timestamp", "day").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("record_count"), F.hll_sketch_agg("table_name", SKETCH_BITS).alias("tables")
    )
    per_day.withColumn("stored_at", F.current_timestamp()).write.mode("append").parquet(path)


def read_day_summaries(spark: SparkSession, path: str) -> DataFrame:
    """The latest summary of each day: (day, record_count, tables)."""
    stored = spark.read.schema(SUMMARIES).parquet(path)
    latest = F.max_by(F.struct("record_count", "tables"), "stored_at").alias("latest")
    return stored.groupBy("day").agg(latest).select("day", "latest.*")


def _merged(summaries: DataFrame, *period) -> DataFrame:
    return summaries.groupBy(*period).agg(
        F.sum("record_count").alias("record_count"),
        F.hll_sketch_estimate(F.hll_union_agg("tables")).cast("double").alias("table_estimate"),
    )


def tables_by_period(summaries: DataFrame) -> DataFrame:
    """Records and estimated distinct tables of every week (from Monday) and month with records."""
    units = [F.struct(F.lit(unit).alias("unit"), F.date_trunc(unit, "day").alias("period_start")) for unit in ("week", "month")]
    return _merged(summaries.select("*", F.inline(F.array(*units))), "unit", "period_start")


def tables_between(summaries: DataFrame, first: date, last: date) -> DataFrame:
    """The same for the days from ``first`` to ``last``: one row."""
    return _merged(summaries.where(F.col("day").between(first, last)))
