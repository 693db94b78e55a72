"""Repeatable generation of shop data: customers, orders that reference existing customers, payments.

Every random choice is a hash draw of (seed, key, salt), so the rows depend
only on the seed and the inputs, never on partitioning, task order or retries.
Nothing is collected to the driver: customer ids are drawn by position in the
sorted parent keys (numbered slice by slice) and joined back by position, and
payment events come from ``explode(sequence(...))`` over the orders.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.draws import draw_below, draw_between, draw_choice
from tablewarden.operators.ordering import with_position
from tablewarden.schemas import CUSTOMERS, ORDERS, PAYMENTS

# Name lists the customer generator draws from.
FIRST_NAMES = ["Alice", "Bob", "Carol", "Dave", "Eve"]
LAST_NAMES = ["Smith", "Jones", "Taylor", "Brown", "Wilson"]
# Value sets of the generated orders and payments.
ORDER_STATUSES = ["NEW", "SHIPPED", "DELIVERED", "CANCELLED"]
PAYMENT_METHODS = ["CREDIT_CARD", "PAYPAL", "WIRE"]
FINAL_STATUSES = ["FAILED", "SUCCESS"]
PENDING = "PENDING"

YEAR_SECONDS = 365 * 24 * 3600
MINUTE_MICROS = 60 * 1_000_000


def _as_time(value: datetime | str | Column) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value).cast("timestamp")
    return F.lit(value).cast("timestamp")


def generate_customers(spark: SparkSession, count: int = 300, seed: int | str = 0) -> DataFrame:
    """Customers 1..count with a first and a last name each drawn from five."""
    ids = spark.range(1, count + 1).select(F.col("id").alias("customer_id"))
    key = F.col("customer_id")
    out = ids.select(
        key,
        draw_choice(seed, key, "first_name", FIRST_NAMES).alias("first_name"),
        draw_choice(seed, key, "last_name", LAST_NAMES).alias("last_name"),
    )
    return out.select(*[F.col(f.name).alias(f.name, metadata=f.metadata) for f in CUSTOMERS.fields])


def generate_orders(
    customers: DataFrame,
    count: int = 1000,
    seed: int | str = 0,
    as_of: datetime | str | Column = "2027-01-01 00:00:00",
) -> DataFrame:
    """Orders 1..count, each with an existing customer, a time in [as_of - 365 days, as_of] and a status.

    Parents are the distinct non-null customer ids, numbered 0..P-1 in id order;
    an order draws a number below P and joins to the parent with that number.
    """
    spark = customers.sparkSession
    parents = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    numbered = with_position(parents, [F.col("customer_id").asc()], name="_parent")
    parent_count = parents.select(F.count(F.lit(1))).scalar()
    key = F.col("order_id")
    orders = spark.range(1, count + 1).select(F.col("id").alias("order_id")).select(
        key,
        draw_below(seed, key, "customer", parent_count).alias("_parent"),
        F.timestamp_micros(
            F.unix_micros(_as_time(as_of))
            - draw_below(seed, key, "date", YEAR_SECONDS + 1) * F.lit(1_000_000)
        ).alias("order_date"),
        draw_choice(seed, key, "status", ORDER_STATUSES).alias("order_status"),
    )
    out = orders.join(numbered, "_parent")
    return out.select(*[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in ORDERS.fields])


def generate_payments(orders: DataFrame, seed: int | str = 0, first_id: int = 1000) -> DataFrame:
    """Payment events per order: one final event, or PENDING then a final one.

    n is drawn from 1, 2, 3 per order (n = 1: one event; 2 or 3: two events);
    one method per order; amount 1.00..500.00 and created = order_date + 1..10
    minutes drawn per event. Ids run from ``first_id`` in (order_id, event) order.
    """
    per_order = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    oid = F.col("order_id")
    events = per_order.select(
        oid,
        "order_date",
        F.when(draw_between(seed, oid, "n", 1, 3) == 1, F.lit(1)).otherwise(F.lit(2)).alias("_events"),
        draw_choice(seed, oid, "method", PAYMENT_METHODS).alias("payment_method"),
    ).select("*", F.explode(F.sequence(F.lit(1), F.col("_events"))).alias("_seq"))
    ek = F.concat_ws("|", oid.cast("string"), F.col("_seq").cast("string"))
    rows = events.select(
        oid,
        "_seq",
        "payment_method",
        F.when((F.col("_events") == 2) & (F.col("_seq") == 1), F.lit(PENDING))
        .otherwise(draw_choice(seed, ek, "final", FINAL_STATUSES))
        .alias("payment_status"),
        ((F.lit(100) + draw_below(seed, ek, "amount", 49901)) / F.lit(100))
        .cast("decimal(10,2)")
        .alias("payment_amount"),
        F.timestamp_micros(
            F.unix_micros(F.col("order_date")) + draw_between(seed, ek, "minutes", 1, 10) * F.lit(MINUTE_MICROS)
        ).alias("created"),
    )
    numbered = with_position(
        rows, [oid.asc(), F.col("_seq").asc()], name="payment_id", start=first_id
    )
    return numbered.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name, metadata=f.metadata) for f in PAYMENTS.fields]
    )
