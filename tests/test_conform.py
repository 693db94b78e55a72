"""Conforming frames to declared schemas: names, order, types, comments and bad values."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest

from tablewarden.operators.conform import SchemaMismatch, conform
from tablewarden.schemas import CUSTOMERS, ORDERS, PAYMENTS


def test_reorders_drops_extras_and_casts(spark):
    # Customer names made up for this test.
    df = spark.createDataFrame(
        [(" Smith ", "7", "Ann", "x"), (None, None, None, None), ("O'Neil", "7", "Ann", "y")],
        "last_name string, customer_id string, first_name string, note string",
    )
    out = conform(df, CUSTOMERS)
    assert out.columns == ["customer_id", "first_name", "last_name"]
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "string", "string"]
    rows = sorted(out.collect(), key=lambda r: (r.customer_id is None, r.last_name or ""))
    assert [tuple(r) for r in rows] == [(7, "Ann", " Smith "), (7, "Ann", "O'Neil"), (None, None, None)]


def test_column_comments_are_attached(spark):
    df = spark.createDataFrame([(1, 2)], "order_id long, customer_id long").selectExpr(
        "*", "timestamp'2026-01-01 00:00:00' as order_date", "'NEW' as order_status"
    )
    out = conform(df, ORDERS)
    assert [f.metadata.get("comment") for f in out.schema.fields] == [
        f.metadata["comment"] for f in ORDERS.fields
    ]


def test_missing_column_fails_naming_it(spark):
    df = spark.createDataFrame([("1", "a")], "customer_id string, first_name string")
    with pytest.raises(SchemaMismatch, match="last_name"):
        conform(df, CUSTOMERS)


def test_bad_text_fails_in_fail_mode(spark):
    df = spark.createDataFrame([("abc", "A", "B")], "customer_id string, first_name string, last_name string")
    with pytest.raises(Exception, match="customer_id"):
        conform(df, CUSTOMERS).collect()


def test_null_and_quarantine_modes(spark):
    df = spark.createDataFrame(
        [("1", "2", "2026-03-01 10:00:00", "NEW"), ("abc", "2", "13/31/2026", "NEW"), (None, None, None, None)],
        "order_id string, customer_id string, order_date string, order_status string",
    )
    nulls = conform(df, ORDERS, on_bad="null").collect()
    assert sorted((r.order_id is None, r.order_date is None) for r in nulls) == [
        (False, False),
        (True, True),
        (True, True),
    ]
    quarantined = list(
        (r.customer_id, r.order_status, tuple(r.bad_fields)) for r in conform(df, ORDERS, on_bad="quarantine").collect()
    )
    expected = [(2, "NEW", ()), (2, "NEW", ("order_id", "order_date")), (None, None, ())]
    assert sorted(quarantined, key=str) == sorted(expected, key=str)


def test_conforming_twice_equals_once(spark):
    df = spark.createDataFrame(
        [("2", "1", "CARD", "SUCCESS", "12.50", datetime(2026, 1, 1, 0, 1))],
        "order_id string, payment_id string, payment_method string, payment_status string, "
        "payment_amount string, created timestamp",
    )
    once = conform(df, PAYMENTS)
    twice = conform(once, PAYMENTS)
    assert once.collect() == twice.collect()
    assert once.first().payment_amount == Decimal("12.50")
