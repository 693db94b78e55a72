"""Clean shop tables for ingestion: one row per key, no orphans, rejected rows kept apart.

Each table is reduced to one row per key by a partial aggregation, so repeated
rows and hot keys meet only as one row per task. A rejected customer takes its
orders along, and they their payments; the tables are therefore judged in that order.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.integrity import integrity_gate
from tablewarden.operators.ordering import materialize
from tablewarden.schemas import ENTITY_SCHEMAS, column_names
from tablewarden.sinks.csv_files import publish_together

PUBLISHED, NULL_KEY, KEY_CONFLICT, ORPHAN = "PUBLISHED", "NULL_KEY", "KEY_CONFLICT", "ORPHAN"

#: Key of each table, and the table that its foreign key refers to.
KEYS = {"customers": "customer_id", "orders": "order_id", "payments": "payment_id"}
PARENTS = {"orders": "customers", "payments": "orders"}


def judge_keys(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Per table and key: record_key, row_count, outcome and, in ``row``, the row it stands for.

    The outcome is NULL_KEY, KEY_CONFLICT when the key's rows differ, ORPHAN when
    the parent's key is null or not published itself, or PUBLISHED. Only repeated
    rows and the order of rows have no influence.
    """
    judged: dict[str, DataFrame] = {}
    for entity, key in KEYS.items():
        row = F.struct(*column_names(ENTITY_SCHEMAS[entity]))
        per_key = raw[entity].groupBy(F.col(key).alias("record_key")).agg(
            F.count(F.lit(1)).alias("row_count"), F.min(row).alias("row"), F.max(row).alias("_greatest")
        )
        known = F.lit(True)
        if entity in PARENTS:
            parent = judged[PARENTS[entity]].where(F.col("outcome") == PUBLISHED)
            parent = parent.select(F.col("record_key").alias("_parent"))
            per_key = per_key.join(parent, F.col(f"row.{KEYS[PARENTS[entity]]}") == F.col("_parent"), "left")
            known = F.col("_parent").isNotNull()
        outcome = (
            F.when(F.col("record_key").isNull(), NULL_KEY)
            .when(~F.col("row").eqNullSafe(F.col("_greatest")), KEY_CONFLICT)
            .when(~known, ORPHAN)
            .otherwise(PUBLISHED)
        )
        judged[entity] = materialize(per_key.select("record_key", "row_count", outcome.alias("outcome"), "row"))
    return judged


def publish_clean_data(
    customers: DataFrame, orders: DataFrame, payments: DataFrame, folder: str, single_file: bool = True
) -> DataFrame:
    """Publish the clean rows as CSV, keep the rejected ones, and return every key's outcome.

    The files appear in ``<folder>/customers``, ``orders`` and ``payments`` once all
    three are complete; an orphan among their rows ends the job before that.
    Rejected rows go to ``<folder>/rejected/<table>`` as Parquet, with their outcome.
    """
    raw = {"customers": customers, "orders": orders, "payments": payments}
    judged = judge_keys(raw)
    clean = {entity: keys.where(F.col("outcome") == PUBLISHED).select("row.*") for entity, keys in judged.items()}
    integrity_gate(clean["customers"], clean["orders"], clean["payments"])
    for entity, keys in judged.items():
        rejected = keys.where(F.col("outcome") != PUBLISHED).select("record_key", "outcome")
        rows = raw[entity].join(rejected, F.col(KEYS[entity]).eqNullSafe(F.col("record_key"))).drop("record_key")
        rows.write.mode("errorifexists").parquet(f"{folder}/rejected/{entity}")
    publish_together({f"{folder}/{entity}": rows for entity, rows in clean.items()}, "clean", single_file)
    return reduce(
        DataFrame.unionByName,
        [keys.select(F.lit(entity).alias("entity"), "record_key", "row_count", "outcome") for entity, keys in judged.items()],
    )
