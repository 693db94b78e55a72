"""Data-quality checks on the raw shop tables: repeated keys, payment rules, order summaries.

All checks are grouped aggregations keyed by the table key. Repeated rows are
recognised by comparing the smallest and largest whole row of a key (a
partial aggregate) instead of collecting the copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.time import UNIT_MICROS
from tablewarden.operators.ordering import with_position

PAYMENT_STATUSES = ("PENDING", "FAILED", "SUCCESS")
PAYMENT_METHODS = ("CREDIT_CARD", "PAYPAL", "WIRE")
MIN_AMOUNT, MAX_AMOUNT = "1.00", "500.00"


def repeated_keys(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Keys occurring in more than one row, with the copy count and whether all copies are equal."""
    row = F.struct(*[F.col(c) for c in df.columns])
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.col(key).cast("bigint").alias("key_value"))
        .agg(F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"))
        .where(F.col("copies") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            "key_value",
            "copies",
            F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        )
    )


def duplicate_keys(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    return (
        repeated_keys(customers, "customer_id", "raw_customers")
        .unionByName(repeated_keys(orders, "order_id", "raw_orders"))
        .unionByName(repeated_keys(payments, "payment_id", "raw_payments"))
    )


def order_payment_summary(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Per order: payment events, status of the latest payment, amount paid successfully."""
    order_rows = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.min("order_status").alias("order_status"))
    )
    pay = (
        payments.where(F.col("order_id").isNotNull())
        .distinct()
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.max(F.struct("payment_id", "payment_status")).alias("_last"),
            F.sum(F.when(F.col("payment_status") == "SUCCESS", F.col("payment_amount"))).alias("_paid"),
        )
    )
    return order_rows.join(pay, "order_id", "left").select(
        "order_id",
        "order_status",
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        F.col("_last.payment_status").alias("last_status"),
        F.coalesce(F.col("_paid"), F.lit(0)).cast("decimal(20,2)").alias("paid_amount"),
    )


def payment_rule_violations(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """One row per order and broken generator rule, with the order's distinct payment events.

    Rules: TOO_MANY, NO_PENDING_FIRST, FINAL_PENDING, MIXED_METHOD, BAD_VALUE, BAD_TIME.
    """
    pay = payments.where(F.col("order_id").isNotNull()).distinct()
    bad_value = (
        F.col("payment_status").isNull()
        | ~F.col("payment_status").isin(*PAYMENT_STATUSES)
        | F.col("payment_method").isNull()
        | ~F.col("payment_method").isin(*PAYMENT_METHODS)
        | F.col("payment_amount").isNull()
        | (F.col("payment_amount") < F.lit(MIN_AMOUNT).cast("decimal(10,2)"))
        | (F.col("payment_amount") > F.lit(MAX_AMOUNT).cast("decimal(10,2)"))
    )
    # The order dates each payment is timed against, as one row per order: a
    # payment is outside the 1..10 minute window for some date exactly when it
    # is too early for the latest date or too late for the earliest one, and a
    # null date never fits. One row per order means the join adds no rows.
    dates = (
        orders.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.min("order_date").alias("_date_lo"),
            F.max("order_date").alias("_date_hi"),
            (F.count(F.lit(1)) > F.count("order_date")).alias("_date_null"),
        )
    )
    mistimed = (
        F.coalesce(F.col("_date_null"), F.lit(True))
        | F.col("_created_null")
        | F.col("_date_lo").isNull()
        | (F.unix_micros("_created_lo") - F.unix_micros("_date_hi") < F.lit(UNIT_MICROS["minute"]))
        | (F.unix_micros("_created_hi") - F.unix_micros("_date_lo") > F.lit(10 * UNIT_MICROS["minute"]))
    )
    # Payments are combined per order before the join, inside each task first, so
    # an order with very many payments meets its dates as a single row.
    per_order = (
        pay.groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.min(F.struct("payment_id", "payment_status")).alias("_first"),
            F.max(F.struct("payment_id", "payment_status")).alias("_last"),
            F.min("payment_method").alias("_method_lo"),
            F.max("payment_method").alias("_method_hi"),
            F.bool_or(bad_value).alias("_bad_value"),
            F.min("created").alias("_created_lo"),
            F.max("created").alias("_created_hi"),
            F.bool_or(F.col("created").isNull()).alias("_created_null"),
        )
        .join(dates, "order_id", "left")
    )
    rules = F.array_compact(
        F.array(
            F.when(F.col("events") > 2, F.lit("TOO_MANY")),
            F.when(
                (F.col("events") == 2)
                & ~F.coalesce(F.col("_first.payment_status") == "PENDING", F.lit(False)),
                F.lit("NO_PENDING_FIRST"),
            ),
            F.when(F.coalesce(F.col("_last.payment_status") == "PENDING", F.lit(False)), F.lit("FINAL_PENDING")),
            F.when(F.col("_method_lo") != F.col("_method_hi"), F.lit("MIXED_METHOD")),
            F.when(F.col("_bad_value"), F.lit("BAD_VALUE")),
            F.when(mistimed, F.lit("BAD_TIME")),
        )
    )
    return per_order.select(
        "order_id", F.explode(rules).alias("rule"), F.col("events").cast("bigint").alias("events")
    )


def dense_payment_ids(payments: DataFrame, first_id: int = 1000) -> DataFrame:
    """Consecutive ids from ``first_id`` in (order_id, created, payment_id) order, nulls last.

    Numbered by range slices (see ``ordering.with_position``), never in one task.
    """
    order = [
        F.col("order_id").asc_nulls_last(),
        F.col("created").asc_nulls_last(),
        F.col("payment_id").asc_nulls_last(),
    ]
    numbered = with_position(
        payments.select("payment_id", "order_id", "created"), order, name="new_payment_id", start=first_id
    )
    return numbered.select("new_payment_id", "payment_id", "order_id")
