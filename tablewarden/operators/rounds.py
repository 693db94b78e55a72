"""Re-governing tables round after round until their answer passes or a round limit is hit.

Each governance run is one round. A table passes when its latest answer
succeeded and scored above 0.7 (the review screen's green); otherwise it is
asked again in the next run, unless it has used up ``max_rounds`` attempts.
The plan is one aggregation per table over the action log and the replies plus,
for tables to retry, the next request. ``regovern`` sends those requests through
a model client and plans again until no table is left to ask.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.grading import YELLOW_LIMIT
from tablewarden.functions.prompts import comment_prompt, name_based_id
from tablewarden.operators.governance import comment_answers, latest_scores, score_requests, send_requests
from tablewarden.session import new_run_folder


def regovern_plan(actions: DataFrame, replies: DataFrame, max_rounds: int = 3, next_run_id: str = "next") -> DataFrame:
    """Per governed table: rounds so far, latest outcome and what happens next.

    Both the action log and the replies count, so an answer takes effect before
    it is logged: rounds are the distinct runs that governed the table, and the
    newest answer or record decides. ``decision`` is PASSED, RETRY or GAVE_UP;
    RETRY rows carry the request for the next round.
    """
    ev = F.col("evaluation")
    passed = F.coalesce(F.col("govern_success"), F.lit(False)) & ev.isNotNull() & ~F.isnan(ev) & (
        ev > F.lit(YELLOW_LIMIT).cast("float")
    )
    columns = ["table_name", "run_id", "timestamp", "record_id", "govern_success", "evaluation"]
    answers = comment_answers(replies).join(latest_scores(replies), "request_id", "left")
    answers = answers.withColumnsRenamed({"received_at": "timestamp", "request_id": "record_id", "success": "govern_success"})
    history = actions.select(columns).unionByName(answers.select(columns)).where(F.col("table_name").isNotNull())
    plan = (
        history.withColumn("passed", passed)
        .groupBy("table_name")
        .agg(
            F.countDistinct("run_id").alias("rounds"),
            F.max(F.struct("timestamp", "record_id", "passed", "evaluation")).alias("_last"),
        )
        .select(
            "table_name",
            F.col("rounds").cast("bigint").alias("rounds"),
            F.col("_last.timestamp").alias("last_governed"),
            F.col("_last.evaluation").alias("last_evaluation"),
            F.col("_last.passed").alias("passed"),
        )
    )
    decision = (
        F.when(F.col("passed"), F.lit("PASSED"))
        .when(F.col("rounds") >= F.lit(max_rounds), F.lit("GAVE_UP"))
        .otherwise(F.lit("RETRY"))
    )
    plan = plan.withColumn("decision", decision)
    retry = F.col("decision") == F.lit("RETRY")
    return plan.select(
        "table_name",
        "rounds",
        "last_governed",
        "last_evaluation",
        "decision",
        F.when(retry, name_based_id("comment-request", F.lit(next_run_id), F.col("table_name"))).alias(
            "next_request_id"
        ),
        F.when(retry, comment_prompt(F.col("table_name"))).alias("next_prompt"),
    )


def regovern(actions: DataFrame, replies: DataFrame, ask, run_id: str, max_rounds: int = 3) -> DataFrame:
    """Ask again, run after run, until every table passes or has had ``max_rounds`` runs; returns the last plan.

    ``ask`` is a model client as ``send_requests`` takes it. It gets the comment
    requests of a round and then the requests to score their answers. Replies are
    written to the shared folder before they are read, so no request is sent
    again when a later step is recomputed.
    """
    spark = actions.sparkSession
    folder = new_run_folder(spark, "regovern")

    def answered(requests: DataFrame, name: str) -> DataFrame:
        sent = send_requests(requests, ask)
        sent.write.parquet(f"{folder}/{name}")
        return spark.read.schema(sent.schema).parquet(f"{folder}/{name}")

    for attempt in range(1, max_rounds + 1):
        run = f"{run_id}-{attempt}"
        plan = regovern_plan(actions, replies, max_rounds, run).where(F.col("decision") == F.lit("RETRY"))
        requests = plan.select(
            F.col("next_request_id").alias("request_id"),
            F.lit(run).alias("run_id"),
            "table_name",
            F.col("next_prompt").alias("prompt"),
        )
        answers = answered(requests, f"answers-{attempt}")
        if answers.isEmpty():
            break
        scores = answered(score_requests(answers), f"scores-{attempt}")
        replies = replies.select(answers.columns).unionByName(answers).unionByName(scores)
    return regovern_plan(actions, replies, max_rounds)
