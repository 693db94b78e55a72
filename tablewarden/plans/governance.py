"""Governance-run jobs: requests for the model, replies read back, action records assembled."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import catalog, governance, rounds, samples
from tablewarden.sources.tables import open_tables


def read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct model reply read into success, answer text and error."""
    return governance.read_responses(open_tables(spark, data_dir).model_replies)


def read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct score reply read into a number (null unless a plain number)."""
    return governance.read_scores(open_tables(spark, data_dir).model_replies)


def comment_requests(
    spark: SparkSession,
    data_dir: str,
    run_id: str | None = None,
    catalog_name: str | None = None,
    schema_name: str | None = None,
) -> DataFrame:
    """One comment-review request per governed table of the catalog listing."""
    t = open_tables(spark, data_dir)
    inventory = catalog.table_inventory(t.catalog_tables, catalog_name, schema_name)
    return governance.comment_requests(inventory, run_id or str(uuid.uuid4()))


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """One judge request per comment answer received."""
    replies = open_tables(spark, data_dir).model_replies
    return governance.score_requests(replies, with_prompt=False)


def govern_table_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The action records of one governance run over the received replies.

    ``tablewarden.sinks.action_log.append_actions`` appends them to an action log.
    """
    return governance.assemble_actions(open_tables(spark, data_dir).model_replies)


def comment_generation(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """Requests asking the model to judge or replace each table comment, with the table's context.

    ``governance.send_requests`` sends them through a model client.
    """
    t = open_tables(spark, data_dir)
    return governance.comment_generation_requests(t.catalog_tables, t.catalog_columns, run_id or str(uuid.uuid4()))


def comment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge requests (with the full instruction) scoring each comment answer received."""
    return governance.score_requests(open_tables(spark, data_dir).model_replies, with_prompt=True)


def regovern_until_sufficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tables pass, get asked again next round, or have used up their three rounds."""
    t = open_tables(spark, data_dir)
    return rounds.regovern_plan(t.govern_actions, t.model_replies, max_rounds=3)


def failed_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model requests whose reply could not be read, per day, purpose and state."""
    return governance.failed_requests(open_tables(spark, data_dir).model_replies)


def column_comment_requests(spark: SparkSession, data_dir: str, run_id: str | None = None) -> DataFrame:
    """One model request per column that lacks a comment, with what its sampled values look like."""
    t = open_tables(spark, data_dir)
    return samples.column_comment_requests(t.catalog_columns, t.catalog_tables, t.column_samples, run_id or str(uuid.uuid4()))


def column_value_samples(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 0) -> DataFrame:
    """A repeatable sample of the different values of every column of the shop tables."""
    t = open_tables(spark, data_dir)
    return reduce(
        DataFrame.unionByName,
        [
            samples.value_samples(getattr(t, name), k, seed).select(F.lit(name).alias("table_name"), "*")
            for name in ("raw_customers", "raw_orders", "raw_payments")
        ],
    )
