"""Generated shop data keeps the generator's rules and is the same at any partition count."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablewarden.functions.draws import draw_below
from tablewarden.operators import generate, integrity


def test_orders_reference_existing_customers_and_repeat(spark):
    customers = spark.createDataFrame([(i,) for i in [3, 3, 5, 9, None, 12, 40]], "customer_id long")
    a = generate.generate_orders(customers, count=200, seed=7, as_of="2027-01-01 00:00:00")
    b = generate.generate_orders(customers.repartition(5), count=200, seed=7, as_of="2027-01-01 00:00:00")
    rows = a.collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in b.collect())
    assert sorted(r.order_id for r in rows) == list(range(1, 201))
    assert {r.customer_id for r in rows} <= {3, 5, 9, 12, 40}
    assert len({r.customer_id for r in rows}) == 5
    low, high = datetime(2027, 1, 1) - timedelta(days=365), datetime(2027, 1, 1)
    assert all(low <= r.order_date.replace(tzinfo=None) <= high for r in rows)
    assert {r.order_status for r in rows} <= set(generate.ORDER_STATUSES)
    assert integrity.orphan_orders(a, customers).count() == 0


def test_payments_follow_the_rules(spark):
    customers = generate.generate_customers(spark, count=50, seed=1)
    orders = generate.generate_orders(customers, count=400, seed=1)
    pays = generate.generate_payments(orders.unionByName(orders.limit(20)), seed=1)
    again = generate.generate_payments(orders.repartition(7), seed=1)
    rows = pays.collect()
    assert sorted(tuple(r) for r in rows) == sorted(tuple(r) for r in again.collect())
    ids = sorted(r.payment_id for r in rows)
    assert ids == list(range(1000, 1000 + len(rows)))
    by_order = {}
    for r in sorted(rows, key=lambda r: r.payment_id):
        by_order.setdefault(r.order_id, []).append(r)
    assert len(by_order) == 400
    for events in by_order.values():
        assert len(events) in (1, 2)
        assert len({e.payment_method for e in events}) == 1
        if len(events) == 2:
            assert events[0].payment_status == "PENDING"
        assert events[-1].payment_status in ("FAILED", "SUCCESS")
        for e in events:
            assert 1 <= float(e.payment_amount) <= 500
    od = {r.order_id: r.order_date for r in orders.collect()}
    for r in rows:
        minutes = (r.created - od[r.order_id]).total_seconds() / 60
        assert minutes in range(1, 11)
    assert integrity.orphan_payments(pays, orders).count() == 0
    shares = pays.groupBy("order_id").count().groupBy("count").count().collect()
    assert {r["count"] for r in shares} == {1, 2}
    assert pays.where(F.col("payment_status") == "PENDING").count() > 0


def test_draws_reach_beyond_32_bits(spark):
    drawn = spark.range(100).select(draw_below(0, F.col("id"), "parent", 1 << 40).alias("n")).agg(F.min("n"), F.max("n")).first()
    assert 0 <= drawn[0] < 1 << 38 and drawn[1] > 1 << 39
