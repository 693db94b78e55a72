"""A whole governance run: every table's comment is judged, the judgement scored, and the outcome logged.

The run keeps a ledger of the model's replies. Requests are sent some at a time
and their replies written before the next ones go out; a run that is started
again under its run id finds them there and asks only what is still open. The
ids of requests and records follow from the run id and the table, so appending
to the action log again adds nothing twice either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.governance import (
    REPLIES,
    assemble_actions,
    comment_generation_requests,
    score_requests,
    send_requests,
)
from tablewarden.operators.ordering import materialize
from tablewarden.sinks.action_log import append_actions, read_action_log

#: Requests sent between two writes of the ledger: no more are asked again after a failure.
REQUESTS_AT_ONCE = 5000

ModelClient = Callable[[list[str]], list[tuple[str, list[str] | None]]]


def ask_once(requests: DataFrame, ask: ModelClient, ledger_path: str) -> DataFrame:
    """The replies to all ``requests``; only those without a reply in the ledger are sent."""
    spark = requests.sparkSession
    spark.createDataFrame([], REPLIES).write.mode("append").parquet(ledger_path)  # so that there is a ledger to read
    answered = spark.read.schema(REPLIES).parquet(ledger_path).select("request_id")
    unanswered = materialize(requests.join(answered, "request_id", "left_anti"))
    parts = -(-unanswered.count() // REQUESTS_AT_ONCE)
    for part in range(parts):
        now = unanswered.where(F.pmod(F.xxhash64("request_id"), F.lit(parts)) == part)
        send_requests(now, ask).write.mode("append").parquet(ledger_path)
    return spark.read.schema(REPLIES).parquet(ledger_path).join(requests.select("request_id"), "request_id", "left_semi")


def govern_catalog(
    catalog_tables: DataFrame,
    catalog_columns: DataFrame,
    column_samples: DataFrame | None,
    ask: ModelClient,
    run_id: str,
    ledger_path: str,
    log_path: str,
) -> DataFrame:
    """Govern every listed table that isn't temporary; returns the records this run has in the action log.

    The model sees a table's comment, its columns and what their sampled values
    look like. It is asked once about each table and once to score each answer,
    failed answers included.
    """
    described = comment_generation_requests(catalog_tables, catalog_columns, run_id, column_samples)
    context = F.concat(
        F.lit("\n\nCurrent comment: "), F.coalesce("current_comment", F.lit("none")), F.lit("\nColumns:\n"), F.col("columns")
    )
    answers = ask_once(described.withColumn("prompt", F.concat("prompt", context)), ask, ledger_path)
    scores = ask_once(score_requests(answers), ask, ledger_path)
    append_actions(assemble_actions(answers.unionByName(scores)), log_path)
    return read_action_log(catalog_tables.sparkSession, log_path).where(F.col("run_id") == run_id)
