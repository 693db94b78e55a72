"""Distinct tables over weeks, months and other ranges, from stored summaries; and counted as a stream."""

from __future__ import annotations

import os
from datetime import date, datetime, timedelta

from tablewarden.jobs import JOBS
from tablewarden.operators import periods
from tablewarden.streaming.table_counts import TableCounts, current_table_counts, start_table_counts

from .conftest import data_dir, duckdb_result

EXACT = """
    select unit, date_trunc(unit, timestamp) as period_start, count(*) as records, count(distinct table_name) as tables
    from govern_actions, (values ('week'), ('month')) as units(unit) group by all"""


def test_weeks_and_months_are_close_to_exact_counts(spark):
    exact = {(r.unit, r.period_start.isoformat()[:10]): (r.records, r.tables) for r in duckdb_result(EXACT, data_dir()).itertuples()}
    got = JOBS["tables_by_period"](spark, data_dir()).collect()
    assert len(got) == len(exact)
    for row in got:
        records, tables = exact[row.unit, row.period_start.isoformat()[:10]]
        assert row.record_count == records and abs(row.table_estimate - tables) <= 0.05 * tables


def test_new_records_replace_the_summaries_of_their_days(spark, scratch_dir):
    path = os.path.join(scratch_dir, "summaries")
    rows = [(datetime(2026, 12, 28) + timedelta(days=i), f"t{k}") for i in range(10) for k in range(i, i + 3)] + [(datetime(2027, 1, 20), None)]
    log = spark.createDataFrame(rows, "timestamp timestamp, table_name string")
    periods.store_day_summaries(log, path)
    late = spark.createDataFrame([(datetime(2027, 1, 1, 9), "late")], log.schema)
    periods.store_day_summaries(log.unionByName(late).where("cast(timestamp AS date) = '2027-01-01'"), path)
    stored = periods.read_day_summaries(spark, path)
    got = {(r.unit, r.period_start.date()): (r.record_count, round(r.table_estimate)) for r in periods.tables_by_period(stored).collect()}
    assert got["week", date(2026, 12, 28)] == (22, 10)  # the week spans two years
    assert got["month", date(2026, 12, 1)] == (12, 6) and got["week", date(2027, 1, 18)] == (1, 0)
    between = periods.tables_between(stored, date(2026, 12, 31), date(2027, 1, 2)).first()
    assert (between.record_count, round(between.table_estimate)) == (10, 6)


def test_stream_counts_each_table_once_over_restarts(spark, scratch_dir):
    source, target = os.path.join(scratch_dir, "log"), TableCounts.under(os.path.join(scratch_dir, "counts"))
    day = datetime(2026, 5, 1)
    schema = "timestamp timestamp, table_name string"
    batches = [[(day, "a"), (day, "a"), (day, None)], [(day + timedelta(1), None), (day, "b")], [(day, "a"), (day, "A"), (day + timedelta(2), "a")]]
    for rows in batches:  # each run starts anew from the saved progress
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        start_table_counts(spark, spark.readStream.schema(schema).parquet(source), target).awaitTermination()
    got = {r.day: r.table_count for r in current_table_counts(spark, target).collect()}
    assert got == {day: 3, day + timedelta(1): 0, day + timedelta(2): 1}
