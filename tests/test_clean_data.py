"""Publishing clean shop tables: outcomes cascade, files hold the published rows, rejected rows are kept."""

from __future__ import annotations

import os
from datetime import datetime
from decimal import Decimal

import pytest

from tablewarden.operators.clean import publish_clean_data
from tablewarden.schemas import CUSTOMERS, ORDERS, PAYMENTS
from tablewarden.sinks import csv_files

T = datetime(2026, 5, 1, 12, 0, 0)
CUSTOMER_ROWS = [(1, "Ann", ""), (1, "Ann", ""), (2, "Bob", "Lee"), (2, "Bob", "lee"), (3, 'Zoë, "Z"', None), (None, "No", "Key"), (None, "Nor", "Here")]
ORDER_ROWS = [(10, 1, T, "NEW"), (11, 2, T, "NEW"), (12, 9, T, "NEW"), (13, None, T, None), (14, 3, T, "NEW"), (14, 3, None, "NEW"), (15, 3, None, None)]
PAYMENT_ROWS = [(100 + k, order, "WIRE", "SUCCESS", Decimal("1.50"), T) for k, order in enumerate([10, 11, 14, 15, None, 99])]

OUTCOMES = {
    ("customers", 1, 2, "PUBLISHED"),
    ("customers", 2, 2, "KEY_CONFLICT"),
    ("customers", 3, 1, "PUBLISHED"),
    ("customers", None, 2, "NULL_KEY"),
    ("orders", 10, 1, "PUBLISHED"),
    ("orders", 11, 1, "ORPHAN"),  # its customer was rejected
    ("orders", 12, 1, "ORPHAN"),
    ("orders", 13, 1, "ORPHAN"),
    ("orders", 14, 2, "KEY_CONFLICT"),
    ("orders", 15, 1, "PUBLISHED"),
    ("payments", 100, 1, "PUBLISHED"),
    ("payments", 101, 1, "ORPHAN"),
    ("payments", 102, 1, "ORPHAN"),
    ("payments", 103, 1, "PUBLISHED"),
    ("payments", 104, 1, "ORPHAN"),
    ("payments", 105, 1, "ORPHAN"),
}


def frames(spark, backwards=False):
    step = -1 if backwards else 1
    return [spark.createDataFrame(rows[::step], schema) for rows, schema in ((CUSTOMER_ROWS, CUSTOMERS), (ORDER_ROWS, ORDERS), (PAYMENT_ROWS, PAYMENTS))]


@pytest.mark.parametrize("backwards", [False, True])
def test_outcomes_and_files(spark, scratch_dir, backwards):
    got = publish_clean_data(*frames(spark, backwards), scratch_dir)
    assert {tuple(r) for r in got.collect()} == OUTCOMES
    expected = {
        "customers": (CUSTOMERS, [CUSTOMER_ROWS[0], CUSTOMER_ROWS[4]]),
        "orders": (ORDERS, [ORDER_ROWS[0], ORDER_ROWS[6]]),
        "payments": (PAYMENTS, [PAYMENT_ROWS[0], PAYMENT_ROWS[3]]),
    }
    for entity, (schema, rows) in expected.items():
        (name,) = os.listdir(os.path.join(scratch_dir, entity))
        published = csv_files.read_published(spark, os.path.join(scratch_dir, entity, name), schema)
        assert sorted(map(tuple, published.collect())) == rows
    rejected = spark.read.parquet(os.path.join(scratch_dir, "rejected", "customers"))
    assert sorted((r.first_name, r.last_name, r.outcome) for r in rejected.collect()) == [
        ("Bob", "Lee", "KEY_CONFLICT"), ("Bob", "lee", "KEY_CONFLICT"), ("No", "Key", "NULL_KEY"), ("Nor", "Here", "NULL_KEY"),
    ]


def test_no_file_shows_when_one_cannot_be_written(spark, scratch_dir):
    customers, orders, _ = frames(spark)
    broken = orders.selectExpr("raise_error('cannot be read') AS order_id")
    with pytest.raises(Exception, match="cannot be read"):
        csv_files.publish_together({f"{scratch_dir}/customers": customers, f"{scratch_dir}/orders": broken}, "clean")
    assert not [name for _, _, names in os.walk(scratch_dir) for name in names if name.startswith("clean") and name.endswith(".csv")]
