"""Model replies streamed into action records, each comment answer paired with its score.

The stream keeps, per comment request, the greatest comment reply and the latest
score reply (greatest received_at, then request_id) in the query's state store.
Both are maxima, so a message delivered twice changes nothing, and replies may
come in any order and any time apart: a score that arrives days after its answer
still reaches the record, and a later score replaces an earlier one.

In ``update`` output mode each micro-batch emits only the requests whose answer
or score changed. They are written to ``<log>/batch_<id>/`` (a replayed batch
overwrites its own folder), and the action log holds the newest version of each
record. Record ids are derived from the comment request id, so no request yields
two records. The state has one row per comment request.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewarden.functions.prompts import name_based_id
from tablewarden.functions.text import plain_number
from tablewarden.operators.governance import conform_actions, reply_fields
from tablewarden.schemas import ACTIONS, GENERATED
from tablewarden.streaming.folders import batch_folder, read_batches

CHANGE_SCHEMA = T.StructType(
    [*(T.StructField(f.name, f.dataType) for f in ACTIONS.fields), T.StructField("batch_id", T.LongType())]
)


@dataclass(frozen=True)
class ReplyPairing:
    log_path: str
    checkpoint_path: str

    @staticmethod
    def under(root: str) -> ReplyPairing:
        root = root.rstrip("/")
        return ReplyPairing(f"{root}/action_log", f"{root}/checkpoint")


def start_reply_pairing(
    spark: SparkSession, replies_stream: DataFrame, target: ReplyPairing, available_now: bool = True
) -> StreamingQuery:
    is_comment, is_score = F.col("purpose") == F.lit("comment"), F.col("purpose") == F.lit("score")
    answer = F.struct("received_at", "run_id", "table_name", "success", "text", "error")
    score = F.struct("received_at", "request_id", plain_number(F.col("text")).alias("score"))
    paired = (
        reply_fields(replies_stream)
        .select(
            F.when(is_comment, F.col("request_id")).when(is_score, F.col("parent_request_id")).alias("comment_id"),
            F.when(is_comment, answer).alias("answer"),
            F.when(is_score, score).alias("score"),
        )
        .where(F.col("comment_id").isNotNull())
        .groupBy("comment_id")
        .agg(F.max("answer").alias("answer"), F.max("score").alias("score"))
    )

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        records = batch.where(F.col("answer").isNotNull()).select(
            name_based_id("action-record", F.col("comment_id")).alias("record_id"),
            "answer.run_id",
            "answer.table_name",
            F.col("answer.success").alias("govern_success"),
            F.col("answer.error").alias("govern_error"),
            F.col("score.score").alias("evaluation"),
            F.col("answer.text").alias("sql"),
            F.lit(GENERATED).alias("status"),
            F.col("answer.received_at").alias("timestamp"),
        )
        changes = conform_actions(records).withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        changes.write.mode("overwrite").parquet(batch_folder(target.log_path, batch_id))

    writer = (
        paired.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", target.checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def action_log(spark: SparkSession, target: ReplyPairing) -> DataFrame:
    """The newest version of every record; answers without a score so far have a null evaluation."""
    values = [f.name for f in ACTIONS.fields if f.name != "record_id"]
    newest = F.max(F.struct("batch_id", *values)).alias("_newest")
    changes = read_batches(spark, target.log_path, CHANGE_SCHEMA)
    return changes.groupBy("record_id").agg(newest).select("record_id", *[f"_newest.{v}" for v in values])
