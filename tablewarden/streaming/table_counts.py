"""Distinct governed tables per day, kept current as action records stream in.

The state lets only the first record of each day and table through, however late
it comes, so a batch adds just its new tables to the counts of the batch before.
Each batch writes the counts as a new snapshot; one that is processed again
starts from the same earlier snapshot and replaces its own.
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

COUNTS = T.StructType([T.StructField("day", T.TimestampType()), T.StructField("table_count", T.LongType())])


@dataclass(frozen=True)
class TableCounts:
    result_path: str
    checkpoint_path: str

    @staticmethod
    def under(root: str) -> TableCounts:
        root = root.rstrip("/")
        return TableCounts(f"{root}/result", f"{root}/checkpoint")


def start_table_counts(spark: SparkSession, actions_stream: DataFrame, target: TableCounts, available_now: bool = True) -> StreamingQuery:
    """Start counting each day's distinct table names; a day whose names are all null counts 0."""
    use_utc(spark)
    first_seen = actions_stream.select(utc_floor("timestamp", "day").alias("day"), "table_name").dropDuplicates()
    written: list[int] = []

    def add_new_tables(batch: DataFrame, batch_id: int) -> None:
        earlier = [i for i in complete_batches(spark, target.result_path) if i < batch_id]
        before = read_batches(spark, target.result_path, COUNTS, only=earlier[-1] if earlier else -1)
        added = batch.groupBy("day").agg(F.count("table_name").alias("table_count"))
        counts = before.unionByName(added).groupBy("day").agg(F.sum("table_count").alias("table_count"))
        counts.write.mode("overwrite").parquet(batch_folder(target.result_path, batch_id))
        # The snapshot before this one is kept, in case this batch is processed again.
        stale = [i for i in written if i < (earlier[-1] if earlier else batch_id)]
        remove_batches(spark, target.result_path, stale)
        written[:] = [i for i in written if i not in stale] + [batch_id]

    writer = first_seen.writeStream.foreachBatch(add_new_tables).option("checkpointLocation", target.checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_table_counts(spark: SparkSession, target: TableCounts) -> DataFrame:
    """The newest complete snapshot of the counts."""
    done = complete_batches(spark, target.result_path)
    return read_batches(spark, target.result_path, COUNTS, only=done[-1] if done else -1)
