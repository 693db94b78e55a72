"""Reviewer decisions streamed into a keyed status table (upsert by record).

The stream keeps, per record, the winning counted decision (latest
``decided_at``, then greatest ``decision_id``) and the number of counted
decisions in the query's state store: a ``max(struct(...))`` and a ``count``
grouped by record. In ``update`` output mode each micro-batch emits only the
records whose winner or count changed, with their full new values, so a
decision arriving after a later one for the same record changes the count
but not the winner.

Those changed rows are the upserts. Without a row-update table format they
are written as batch-keyed change folders (a replayed batch overwrites its own
folder); the status table is the action log merged with the newest change of
each record at read time, and ``compact`` folds the changes into a new base.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewarden.operators.review import counted_decisions
from tablewarden.streaming.folders import batch_folder, complete_batches, read_batches

CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("record_id", T.StringType()),
        T.StructField("decision", T.StringType()),
        T.StructField("decided_at", T.TimestampType()),
        T.StructField("decision_id", T.LongType()),
        T.StructField("decision_count", T.LongType()),
        T.StructField("batch_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StatusTable:
    changes_path: str
    base_path: str
    checkpoint_path: str

    @staticmethod
    def under(root: str) -> StatusTable:
        root = root.rstrip("/")
        return StatusTable(f"{root}/changes", f"{root}/base", f"{root}/checkpoint")


def start_decision_upserts(
    spark: SparkSession, decisions_stream: DataFrame, target: StatusTable, available_now: bool = True
) -> StreamingQuery:
    winners = (
        counted_decisions(decisions_stream)
        .groupBy("record_id")
        .agg(
            F.max(F.struct("decided_at", "decision_id", "value")).alias("_win"),
            F.count(F.lit(1)).alias("decision_count"),
        )
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "record_id",
            F.col("_win.value").alias("decision"),
            F.col("_win.decided_at").alias("decided_at"),
            F.col("_win.decision_id").alias("decision_id"),
            "decision_count",
            F.lit(batch_id).cast("bigint").alias("batch_id"),
        ).write.mode("overwrite").parquet(batch_folder(target.changes_path, batch_id))

    writer = (
        winners.writeStream.outputMode("update")
        .foreachBatch(upsert)
        .option("checkpointLocation", target.checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def latest_changes(spark: SparkSession, target: StatusTable, upto: int | None = None) -> DataFrame:
    """Newest change per record (one row per decided record): compacted base plus later changes."""
    bases = complete_batches(spark, target.base_path)
    top = bases[-1] if bases else -1
    later = read_batches(spark, target.changes_path, CHANGE_SCHEMA, above=top)
    if upto is not None:
        later = later.where(F.col("batch_id") <= F.lit(upto))
    changes = read_batches(spark, target.base_path, CHANGE_SCHEMA, only=top).unionByName(later)
    return (
        changes.groupBy("record_id")
        .agg(F.max(F.struct("batch_id", "decided_at", "decision_id", "decision", "decision_count")).alias("_c"))
        .select(
            "record_id",
            F.col("_c.decision").alias("decision"),
            F.col("_c.decided_at").alias("decided_at"),
            F.col("_c.decision_count").alias("decision_count"),
        )
    )


def compact(spark: SparkSession, target: StatusTable) -> None:
    """Fold every committed change folder into one base folder.

    Reads of the status table then merge one base and only the changes after
    it, however long the stream has run. Folded change folders are no longer
    read and may be removed by retention; compaction itself deletes nothing.
    Safe while the stream runs: only folders up to the newest committed one at
    the start are folded.
    """
    ids = complete_batches(spark, target.changes_path)
    bases = complete_batches(spark, target.base_path)
    if not ids or (bases and bases[-1] >= ids[-1]):
        return
    top = ids[-1]
    merged = latest_changes(spark, target, upto=top).select(
        "record_id",
        "decision",
        "decided_at",
        F.lit(None).cast("bigint").alias("decision_id"),
        F.col("decision_count").cast("bigint"),
        F.lit(top).cast("bigint").alias("batch_id"),
    )
    merged.write.mode("overwrite").parquet(batch_folder(target.base_path, top))


def status_table(spark: SparkSession, actions: DataFrame, target: StatusTable) -> DataFrame:
    """Current status of every action record: stored status overridden by its winning decision."""
    changes = latest_changes(spark, target)
    return actions.join(changes, "record_id", "left").select(
        "record_id",
        F.coalesce(F.col("decision"), F.col("status")).alias("status"),
        F.col("status").alias("previous_status"),
        "decided_at",
        F.coalesce(F.col("decision_count"), F.lit(0)).cast("bigint").alias("decision_count"),
    )
