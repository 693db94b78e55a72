"""Streaming jobs run to completion over the tables of a data folder.

Each job streams its source table (``availableNow``: every row present now,
then stop), keeps its progress and results in a fresh folder below the shared
folder, and returns the result table. The same functions in the ``streaming``
package run continuously against a growing source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewarden.session import new_run_folder, use_utc
from tablewarden.sources.tables import read_table
from tablewarden.streaming import decisions, replies, status, table_counts


def _stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table's file(s) as a stream source: a glob naming exactly ``<name>.parquet`` in the folder."""
    schema = read_table(spark, data_dir, name).schema
    source = f"{data_dir.rstrip('/')}/{{{name}.parquet}}"
    return spark.readStream.schema(schema).parquet(source)


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_status_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly status counts maintained from the action log read as a stream."""
    use_utc(spark)
    target = status.StatusCounts.under(new_run_folder(spark, "status_by_hour"))
    _finish(status.start_status_counts(spark, _stream(spark, data_dir, "govern_actions"), target))
    return status.current_status_counts(spark, target)


def stream_apply_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status table upserted from the review decisions read as a stream."""
    use_utc(spark)
    target = decisions.StatusTable.under(new_run_folder(spark, "decision_status"))
    _finish(decisions.start_decision_upserts(spark, _stream(spark, data_dir, "review_decisions"), target))
    return decisions.status_table(spark, read_table(spark, data_dir, "govern_actions"), target)


def stream_replies_to_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action records from the model replies read as a stream."""
    use_utc(spark)
    target = replies.ReplyPairing.under(new_run_folder(spark, "reply_pairing"))
    _finish(replies.start_reply_pairing(spark, _stream(spark, data_dir, "model_replies"), target))
    return replies.action_log(spark, target)


def stream_tables_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tables per day maintained from the action log read as a stream."""
    use_utc(spark)
    target = table_counts.TableCounts.under(new_run_folder(spark, "tables_by_day"))
    _finish(table_counts.start_table_counts(spark, _stream(spark, data_dir, "govern_actions"), target))
    return table_counts.current_table_counts(spark, target)
