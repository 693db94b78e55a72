"""Writing the action log and applying a review: comments set first, then the new state written.

The action log is an append-only parquet folder. Applying a review runs the
validated comment statements against the session catalog (one DDL statement
per changed table, issued from the driver: catalog changes are metadata calls,
and there is at most one per catalog table), and only then writes the action
log's new state with the decided statuses.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators.governance import conform_actions
from tablewarden.operators.ordering import materialize
from tablewarden.operators.review import comment_changes, decided_actions, outdated_records, rejection_reason, restored_comments
from tablewarden.schemas import ACCEPTED, ACTIONS

#: Comment statements that run against the catalog at the same time.
STATEMENTS_AT_ONCE = 8


def append_actions(records: DataFrame, log_path: str) -> None:
    """Append the action records that the log doesn't have yet, by record_id (schema enforced, earlier runs kept).

    So an append that is repeated, because its run failed afterwards or was
    started again, adds nothing twice.
    """
    spark = records.sparkSession
    spark.createDataFrame([], ACTIONS).write.mode("append").parquet(log_path)  # so that there is a log to read
    known = read_action_log(spark, log_path).select("record_id")
    fresh = conform_actions(records).join(known, "record_id", "left_anti")
    conform_actions(fresh).write.mode("append").parquet(log_path)


def read_action_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(ACTIONS).parquet(log_path)


def _quote_name(full_name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in full_name.split("."))


def _string_literal(text: str) -> str:
    """The text as an SQL literal; the dollar sign is escaped too, as Spark replaces variables before it parses."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024") + "'"


def apply_comments_to_catalog(changes: DataFrame, session_name: Callable[[str], str] = str) -> DataFrame:
    """Set each changed table's comment; returns (full_name, error), with a null error where it was set.

    ``changes`` has one row per catalog table (full_name, new_comment); a null comment is removed. ``session_name`` gives the name
    under which the session's catalog knows a table. A table that can't be found or changed is reported
    and doesn't stop the others.
    """
    spark = changes.sparkSession

    def set_comment(row: Row) -> tuple[str, str | None]:
        name = _quote_name(session_name(row.full_name))
        try:
            if row.new_comment is None:  # IS NULL would leave an empty comment
                spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES IF EXISTS ('comment')")
            else:
                spark.sql(f"COMMENT ON TABLE {name} IS {_string_literal(row.new_comment)}")
        except (PySparkException, Py4JJavaError) as error:
            return row.full_name, str(error)
        return row.full_name, None

    with ThreadPoolExecutor(STATEMENTS_AT_ONCE) as pool:
        outcomes = list(pool.map(set_comment, changes.select("full_name", "new_comment").toLocalIterator()))
    return spark.createDataFrame(outcomes, "full_name string, error string")


def restore_comments(
    catalog_tables: DataFrame, changes: DataFrame, at: Column, session_name: Callable[[str], str] = str
) -> DataFrame:
    """Put every table's comment back to what it was at a time; returns the restored tables with an ``error`` where it failed."""
    restored = materialize(restored_comments(catalog_tables, changes, at))
    outcomes = apply_comments_to_catalog(restored.select("full_name", F.col("restored_comment").alias("new_comment")), session_name)
    return restored.join(outcomes, "full_name")


def retire_outdated(actions: DataFrame, decisions: DataFrame, state_path: str) -> DataFrame:
    """Write the log's new state to a new folder, with waiting records OUTDATED that have a newer answer; returns those."""
    outdated = materialize(outdated_records(actions, decisions))
    state = actions.join(outdated.select("record_id", F.col("status").alias("new_status")), "record_id", "left")
    state = state.withColumn("status", F.coalesce("new_status", "status"))
    conform_actions(state).write.mode("errorifexists").parquet(state_path)
    return outdated


def apply_review(
    actions: DataFrame,
    decisions: DataFrame,
    catalog_tables: DataFrame,
    state_path: str,
    session_name: Callable[[str], str] = str,
    changes: DataFrame | None = None,
) -> DataFrame:
    """Apply decisions: accepted, valid comments go to the catalog first, then the decided log is written.

    ``state_path`` must be a new folder: each review writes a new state of the log, with previous_status,
    decided_at and decision_count beside the log's own columns. Where a table's comment could not be set,
    its accepted proposals keep their old status, so that the next review tries them again. A caller that
    has the review's ``comment_changes`` already can pass them as ``changes``.
    """
    if changes is None:
        changes = comment_changes(actions, decisions, catalog_tables)
    outcomes = apply_comments_to_catalog(changes, session_name)
    failed = outcomes.where("error is not null").select(F.lower("full_name").alias("table_key"), F.lit(True).alias("failed")).distinct()
    # One row per table at most, so the log isn't shuffled to meet it.
    state = decided_actions(actions, decisions).join(F.broadcast(failed), F.lower("table_name") == F.col("table_key"), "left")
    held = F.col("failed") & (F.col("status") == F.lit(ACCEPTED)) & rejection_reason().isNull()
    state = state.withColumn("status", F.when(held, F.col("previous_status")).otherwise(F.col("status"))).drop("table_key", "failed")
    state.write.mode("errorifexists").parquet(state_path)
    return actions.sparkSession.read.schema(state.schema).parquet(state_path)
