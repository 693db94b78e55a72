"""Integrity checks: null keys are orphans, repeated rows count, the gate stops the run."""

from __future__ import annotations

import pytest

from tablewarden.__main__ import main
from tablewarden.operators import integrity

from .conftest import data_dir

ORD = "order_id long, customer_id long, order_date timestamp, order_status string"
PAY = (
    "payment_id long, order_id long, payment_method string, payment_status string, "
    "payment_amount decimal(10,2), created timestamp"
)


def _frames(spark):
    customers = spark.createDataFrame([(1, "a", "b"), (1, "a", "b"), (None, "x", "y"), (2, None, None)], "customer_id long, first_name string, last_name string")
    orders = spark.createDataFrame(
        [(10, 1, None, "NEW"), (10, 1, None, "NEW"), (11, None, None, "NEW"), (12, 3, None, "NEW")], ORD
    )
    payments = spark.createDataFrame([(1000, 10, None, None, None, None), (1001, None, None, None, None, None)], PAY)
    return customers, orders, payments


def test_summary_counts_null_keys_and_repeats(spark):
    c, o, p = _frames(spark)
    assert tuple(integrity.integrity_summary(c, o, p).first()) == (4, 2, 2, 1)
    assert sorted(r.order_id for r in integrity.orphan_sample(o, c).collect()) == [11, 12]


def test_gate_raises_with_counts(spark):
    c, o, p = _frames(spark)
    with pytest.raises(integrity.IntegrityError, match="orders_customer: 2 orphans; payments_order: 1 orphans"):
        integrity.integrity_gate(c, o, p, report=lambda text: None)


def test_gate_passes_on_clean_data(spark):
    c, o, p = _frames(spark)
    clean_orders = o.where("customer_id in (1, 2)")
    clean_payments = p.where("order_id = 10")
    rows = integrity.integrity_gate(c, clean_orders, clean_payments).collect()
    assert [(r.check_name, r.orphan_count, r.passed) for r in rows] == [
        ("orders_customer", 0, True),
        ("payments_order", 0, True),
    ]


def test_command_line_gate_ends_with_an_error():
    with pytest.raises(integrity.IntegrityError, match="orders_customer: [0-9]+ orphans"):
        main(["run", "integrity_gate", data_dir("sf0.001")])
