"""Declared schemas of the shop tables and of the action log, with column comments.

The comment texts are the documentation the bronze tables and the action log
carry in the catalog; they travel as field metadata under the key "comment",
which Spark writes into the catalog when a table is created from the schema.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _field(name: str, dtype: T.DataType, comment: str, nullable: bool = True) -> T.StructField:
    return T.StructField(name, dtype, nullable, metadata={"comment": comment})


# Customers: column comments of the bronze customers table.
CUSTOMERS = T.StructType(
    [
        _field("customer_id", T.LongType(), "Unique identifier for each customer"),
        _field("first_name", T.StringType(), "First name of the customer"),
        _field("last_name", T.StringType(), "Last name of the customer"),
    ]
)

# Orders: column comments of the bronze orders table.
ORDERS = T.StructType(
    [
        _field("order_id", T.LongType(), "Unique identifier for each order"),
        _field("customer_id", T.LongType(), "Identifier for the customer who placed the order"),
        _field("order_date", T.TimestampType(), "Date when the order was placed"),
        _field("order_status", T.StringType(), "Current status of the order"),
    ]
)

# Payments: column comments of the bronze payments table.
PAYMENTS = T.StructType(
    [
        _field("payment_id", T.LongType(), "Unique identifier for each payment"),
        _field("order_id", T.LongType(), "Identifier for the order to which the payment belongs"),
        _field("payment_method", T.StringType(), "Method used for the payment"),
        _field("payment_status", T.StringType(), "Current status of the payment"),
        _field("payment_amount", T.DecimalType(10, 2), "Amount of the payment"),
        _field("created", T.TimestampType(), "Timestamp when the payment was created"),
    ]
)

# Action log: one record per governed table per run, with its column comments.
ACTIONS = T.StructType(
    [
        _field("record_id", T.StringType(), "Record id", nullable=False),
        _field("run_id", T.StringType(), "Unique identifier for each govern run"),
        _field("table_name", T.StringType(), "Table name"),
        _field("govern_success", T.BooleanType(), "Govern run status"),
        _field("govern_error", T.StringType(), "Govern run error text"),
        _field("evaluation", T.FloatType(), "Probabitlity that generated value is good"),
        _field("sql", T.StringType(), "Generated SQL"),
        _field("status", T.StringType(), "Status of the govern record"),
        _field("timestamp", T.TimestampType(), "Time generated", nullable=False),
    ]
)

# Table comments of the three bronze tables.
BRONZE_TABLE_COMMENTS = {
    "customers": "Bronze table for customers data loaded from CSV files using Auto Loader",
    "orders": "Bronze table for orders data loaded from CSV files using Auto Loader",
    "payments": "Bronze table for payments data loaded from CSV files using Auto Loader",
}

ENTITY_SCHEMAS = {"customers": CUSTOMERS, "orders": ORDERS, "payments": PAYMENTS}

# Status values an action record can carry once written or decided.
GENERATED = "GENERATED"
ACCEPTED = "ACCEPTED"
DECLINED = "DECLINED"
ARCHIVED = "ARCHIVED"
OUTDATED = "OUTDATED"
DECISION_VALUES = (ACCEPTED, DECLINED, ARCHIVED)


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
