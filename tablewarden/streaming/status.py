"""Hourly status counts of the action log, kept current as records stream in.

The stream aggregates by (UTC hour, status) with no watermark, so a late
record (an old timestamp arriving last) still lands in its own hour and is
never dropped. The running counts live in the query's state store, which the
checkpoint makes durable: a restart continues from the last committed batch
and neither loses nor double-counts rows.

The result has one row per hour and status, so it stays small however many
records arrive; each micro-batch writes the complete result as a new snapshot
folder (``complete`` output mode) and readers take the newest complete one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewarden.functions.time import utc_floor
from tablewarden.session import use_utc
from tablewarden.streaming.folders import batch_folder, complete_batches, read_batches, remove_batches

RESULT_SCHEMA = T.StructType(
    [
        T.StructField("hour", T.TimestampType()),
        T.StructField("status", T.StringType()),
        T.StructField("record_count", T.LongType()),
    ]
)


@dataclass(frozen=True)
class StatusCounts:
    result_path: str
    checkpoint_path: str

    @staticmethod
    def under(root: str) -> StatusCounts:
        root = root.rstrip("/")
        return StatusCounts(f"{root}/result", f"{root}/checkpoint")


def start_status_counts(
    spark: SparkSession,
    actions_stream: DataFrame,
    target: StatusCounts,
    available_now: bool = True,
    keep_snapshots: int = 2,
) -> StreamingQuery:
    """Start maintaining per-hour status counts from a streaming action log."""
    use_utc(spark)
    counts = actions_stream.groupBy(utc_floor("timestamp", "hour").alias("hour"), F.col("status")).agg(
        F.count("status").alias("record_count")
    )

    written: list[int] = []

    def write_snapshot(batch: DataFrame, batch_id: int) -> None:
        batch.select("hour", "status", "record_count").write.mode("overwrite").parquet(
            batch_folder(target.result_path, batch_id)
        )
        if batch_id not in written:
            written.append(batch_id)
        # Older snapshots written by this run are superseded; keep the newest few.
        older = [i for i in written if i < batch_id]
        stale = older[: max(0, len(older) - (keep_snapshots - 1))]
        remove_batches(spark, target.result_path, stale)
        written[:] = [i for i in written if i not in stale]

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_snapshot)
        .option("checkpointLocation", target.checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_status_counts(spark: SparkSession, target: StatusCounts) -> DataFrame:
    """The newest complete snapshot of the counts."""
    done = complete_batches(spark, target.result_path)
    return read_batches(spark, target.result_path, RESULT_SCHEMA, only=done[-1] if done else -1)
