"""Referential integrity of the shop tables: orphans, counts and the gate that stops a run.

The parent side of each check is reduced to its distinct non-null keys before
the anti-join, so the join only ever builds over one row per key. Adaptive
execution broadcasts that side when its measured size is under the broadcast
threshold and otherwise runs a sort-merge anti-join, splitting partitions of a
hot child key (one customer placing a large share of the orders) across tasks.
A null child key never equals a parent key, so it is always an orphan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.schemas import ORDERS, PAYMENTS, column_names


def _parent_keys(parents: DataFrame, key: str) -> DataFrame:
    return parents.select(key).where(F.col(key).isNotNull()).distinct()


def orphans(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """Child rows (repeats kept) whose ``key`` equals no non-null parent key.

    Rows with a null key are orphans without any lookup, so they bypass the
    join instead of all hashing to one shuffle partition.
    """
    keyed = children.where(F.col(key).isNotNull()).join(_parent_keys(parents, key), key, "left_anti")
    return keyed.unionByName(children.where(F.col(key).isNull()))


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    return orphans(orders, customers, "customer_id").select(*column_names(ORDERS))


def orphan_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    return orphans(payments, orders, "order_id").select(*column_names(PAYMENTS))


def orphan_sample(orders: DataFrame, customers: DataFrame, size: int = 20) -> DataFrame:
    """The first ``size`` orphan orders in a fixed order, numbered by sample_rank.

    ``orderBy().limit()`` runs as a per-task top-k merged on the driver side of
    the plan, so only ``size`` rows per task move; numbering those is trivial.
    """
    order = [
        F.col("order_id").asc_nulls_first(),
        F.col("customer_id").asc_nulls_first(),
        F.col("order_date").asc_nulls_first(),
        F.col("order_status").asc_nulls_first(),
    ]
    top = orphan_orders(orders, customers).orderBy(*order).limit(size)
    rank = F.row_number().over(Window.orderBy(*order))
    return top.select(rank.cast("int").alias("sample_rank"), *column_names(ORDERS))


def _orphan_tally(children: DataFrame, parents: DataFrame, key: str) -> DataFrame:
    """One row: child rows and orphan child rows, in one pass over the children."""
    keys = children.select(key)
    marked = keys.where(F.col(key).isNotNull()).join(
        _parent_keys(parents, key).withColumn("_known", F.lit(True)), key, "left"
    )
    unmatched = keys.where(F.col(key).isNull()).select(F.lit(None).cast("boolean").alias("_known"))
    return marked.select("_known").unionByName(unmatched).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_known").isNull()).alias("orphans")
    )


def integrity_summary(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Exactly one row: orders, orphan_orders, payments, orphan_payments."""
    o = _orphan_tally(orders, customers, "customer_id")
    p = _orphan_tally(payments, orders, "order_id")
    spark = orders.sparkSession
    return spark.range(1).select(
        o.select(F.struct("rows", "orphans")).scalar().alias("_o"),
        p.select(F.struct("rows", "orphans")).scalar().alias("_p"),
    ).select(
        F.col("_o.rows").alias("orders"),
        F.col("_o.orphans").alias("orphan_orders"),
        F.col("_p.rows").alias("payments"),
        F.col("_p.orphans").alias("orphan_payments"),
    )


def integrity_checks(customers: DataFrame, orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Two rows, one per foreign key: check_name, orphan_count, passed."""
    s = integrity_summary(customers, orders, payments)
    checks = F.inline(
        F.array(
            F.struct(F.lit("orders_customer").alias("check_name"), F.col("orphan_orders").alias("orphan_count")),
            F.struct(F.lit("payments_order").alias("check_name"), F.col("orphan_payments").alias("orphan_count")),
        )
    )
    return s.select(checks).withColumn("passed", F.col("orphan_count") == 0)


class IntegrityError(ValueError):
    """Raised when a foreign key has orphans; the message names each failing count."""


def integrity_gate(customers: DataFrame, orders: DataFrame, payments: DataFrame, report=print) -> DataFrame:
    """Stop the run when either foreign key has orphans.

    The two check rows and a sample of orphan orders are reported first; only
    the two-row check result is brought to the driver.
    """
    checks = integrity_checks(customers, orders, payments)
    rows = checks.collect()
    failing = [r for r in rows if not r["passed"]]
    checks = orders.sparkSession.createDataFrame(rows, checks.schema)
    if failing:
        report(checks.toPandas().to_string(index=False))
        report(orphan_sample(orders, customers).toPandas().to_string(index=False))
        details = "; ".join(f"{r['check_name']}: {r['orphan_count']} orphans" for r in failing)
        raise IntegrityError(f"Data integrity check failed: {details}")
    return checks
