"""Approximate and sampled jobs stay within their stated error on the test tables."""

from __future__ import annotations

import math

import pandas as pd
import pytest

from tablewarden.plans import catalog as catalog_jobs
from tablewarden.plans import dashboard

from .conftest import data_dir, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_approx_tables_by_day_within_five_percent(spark, scale):
    exact = {r.day: r.table_count for r in dashboard.tables_by_day(spark, data_dir(scale)).collect()}
    approx = {r.day: r.table_estimate for r in dashboard.approx_tables_by_day(spark, data_dir(scale)).collect()}
    assert set(exact) == set(approx)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_score_quantiles_within_one_percent_of_rank(spark):
    folder = data_dir("sf0.1")
    got = {r.day: r for r in dashboard.score_quantiles_by_day(spark, folder).collect()}
    scores = duckdb_result(
        "select date_trunc('day', timestamp) as day, evaluation from govern_actions "
        "where evaluation is not null and not isnan(evaluation) and evaluation between 0 and 1",
        folder,
    )
    scores["day"] = pd.to_datetime(scores["day"]).dt.tz_convert("UTC").dt.tz_localize(None)
    for day, group in scores.groupby("day"):
        values = sorted(group.evaluation.tolist())
        n = len(values)
        row = got[day.to_pydatetime()]
        assert row.scores == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-7]
            assert ranks and min(abs(r - target) for r in ranks) <= tol


def test_audit_sample_is_repeatable_and_sized(spark):
    folder = data_dir("sf0.1")
    actions = spark.read.parquet(f"{folder}/govern_actions.parquet")
    from tablewarden.operators.sampling import audit_sample

    a = {r.record_id for r in audit_sample(actions, 0.01, seed=5).collect()}
    b = {r.record_id for r in audit_sample(actions.repartition(13), 0.01, seed=5).collect()}
    c = {r.record_id for r in audit_sample(actions, 0.01, seed=6).collect()}
    n = actions.count()
    assert a == b and a != c
    assert abs(len(a) - n * 0.01) <= 4 * math.sqrt(n * 0.01 * 0.99)


def test_table_profile_exact_measures(spark):
    folder = data_dir("sf0.01")
    got = {r.column_name: r for r in catalog_jobs.table_profile(spark, folder).collect()}
    for i, col in enumerate(["order_id", "customer_id", "order_date", "order_status"]):
        exact = duckdb_result(
            f"select count(*) n, count({col}) nn, count(distinct {col}) nd from raw_orders", folder
        ).iloc[0]
        row = got[col]
        assert row.ordinal == i + 1
        assert (row.row_count, row.non_null) == (exact.n, exact.nn)
        assert abs(row.distinct_estimate - exact.nd) <= 0.05 * exact.nd
    bounds = duckdb_result(
        "select min(order_id)::varchar a, max(order_id)::varchar b, min(customer_id)::varchar c, "
        "max(customer_id)::varchar d, min(order_status) e, max(order_status) f, "
        "strftime(min(order_date), '%Y-%m-%d %H:%M:%S') g, strftime(max(order_date), '%Y-%m-%d %H:%M:%S') h "
        "from raw_orders",
        folder,
    ).iloc[0]
    assert (got["order_id"].min_value, got["order_id"].max_value) == (bounds.a, bounds.b)
    assert (got["customer_id"].min_value, got["customer_id"].max_value) == (bounds.c, bounds.d)
    assert (got["order_status"].min_value, got["order_status"].max_value) == (bounds.e, bounds.f)
    assert got["order_date"].min_value[:19] == bounds.g and got["order_date"].max_value[:19] == bounds.h


def test_review_turnaround_within_one_percent_of_rank(spark):
    from tablewarden.plans import review as review_jobs

    folder = data_dir("sf0.01")
    got = {r.day: r for r in review_jobs.review_turnaround(spark, folder).collect()}
    waits = duckdb_result(
        """with c as (select record_id, decided_at, decision_id from review_decisions
                      where upper(trim(decision)) in ('ACCEPTED', 'DECLINED', 'ARCHIVED')),
                w as (select * from (select *, row_number() over (partition by record_id
                      order by decided_at desc, decision_id desc) rn from c) where rn = 1)
           select date_trunc('day', w.decided_at) as day,
                  (epoch_us(w.decided_at) - epoch_us(a.timestamp)) / 3600000000.0 as hours
           from w join govern_actions a using (record_id)""",
        folder,
    )
    waits["day"] = pd.to_datetime(waits["day"]).dt.tz_convert("UTC").dt.tz_localize(None)
    assert len(got) == waits["day"].nunique()
    for day, group in waits.groupby("day"):
        values = sorted(group.hours.tolist())
        n = len(values)
        row = got[day.to_pydatetime()]
        assert row.records == n
        tol = max(1, math.floor(0.01 * n))
        for q, value in ((0.5, row.p50_hours), (0.9, row.p90_hours)):
            ranks = [i + 1 for i, v in enumerate(values) if abs(v - value) < 1e-6]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= tol
