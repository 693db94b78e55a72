"""Governance runs: requests to the language model out, replies in, action records assembled.

The model call itself happens outside Spark. Its boundary is two tables: the
requests built here (one row per table, or per answer to score) and the raw
replies (``model_replies``: one row per delivered message, attachments as an
array of texts). Reading replies, pairing answers with scores and assembling
action records are joins and aggregations, so a run over thousands of tables
costs one distributed job instead of a serial loop on the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.prompts import comment_prompt, name_based_id, score_prompt
from tablewarden.functions.text import plain_number
from tablewarden.functions.time import utc_floor
from tablewarden.operators.samples import column_statistics, statistics_text
from tablewarden.schemas import ACTIONS, GENERATED

COMPLETED = "COMPLETED"

# Raw replies of the model, one row per delivered message.
REPLIES = (
    "request_id string, parent_request_id string, run_id string, table_name string, purpose string, "
    "state string, attachments array<string>, received_at timestamp"
)
NO_ATTACHMENT_ERROR = "Unexpected length of attachements = 0"


def distinct_replies(replies: DataFrame) -> DataFrame:
    """One row per request_id: a message delivered twice counts once."""
    return replies.dropDuplicates(["request_id"])


def _attachment_count(attachments: Column) -> Column:
    return F.when(attachments.isNull(), F.lit(0)).otherwise(F.size(attachments)).cast("int")


def reply_fields(replies: DataFrame) -> DataFrame:
    """Add success, text and error the way the governance run reads a reply.

    COMPLETED with attachments: success, text = last non-null attachment text
    (null when all are null). COMPLETED without attachments: failure with the
    attachment-count error. Any other state (null included): failure naming it.
    """
    state = F.col("state")
    attachments = F.col("attachments")
    count = _attachment_count(attachments)
    completed = F.coalesce(state == F.lit(COMPLETED), F.lit(False))
    success = completed & (count > 0)
    last_text = F.try_element_at(F.filter(attachments, lambda a: a.isNotNull()), F.lit(-1))
    error = (
        F.when(success, F.lit(None).cast("string"))
        .when(completed, F.lit(NO_ATTACHMENT_ERROR))
        .otherwise(F.concat(F.lit("Unexpected status = "), F.coalesce(state, F.lit("UNKNOWN"))))
    )
    return replies.withColumns(
        {
            "success": success,
            "text": F.when(success, last_text),
            "error": error,
            "attachment_count": count,
        }
    )


def read_responses(replies: DataFrame) -> DataFrame:
    return reply_fields(distinct_replies(replies)).select(
        "request_id",
        "purpose",
        "success",
        "text",
        "error",
        F.col("attachment_count").alias("attachments"),
    )


def read_scores(replies: DataFrame) -> DataFrame:
    """Score replies read into a float: null when the call failed or the text is not a plain number."""
    scores = distinct_replies(replies.where(F.col("purpose") == F.lit("score")))
    return reply_fields(scores).select(
        "request_id", "parent_request_id", "text", plain_number(F.col("text")).alias("score")
    )


def comment_answers(replies: DataFrame) -> DataFrame:
    """Each distinct comment request with its reply read (success, text, error)."""
    comments = distinct_replies(replies.where(F.col("purpose") == F.lit("comment")))
    return reply_fields(comments).select(
        "request_id", "run_id", "table_name", "received_at", "success", "text", "error"
    )


def latest_scores(replies: DataFrame) -> DataFrame:
    """Per comment request: the score of its latest score reply (received_at, then request_id)."""
    scores = reply_fields(distinct_replies(replies.where(F.col("purpose") == F.lit("score")))).select(
        "request_id", "parent_request_id", "received_at", plain_number(F.col("text")).alias("score")
    )
    return (
        scores.where(F.col("parent_request_id").isNotNull())
        .groupBy("parent_request_id")
        .agg(F.max(F.struct("received_at", "request_id", "score")).alias("_s"))
        .select(F.col("parent_request_id").alias("request_id"), F.col("_s.score").alias("evaluation"))
    )


def assemble_actions(replies: DataFrame, run_time: Column | None = None) -> DataFrame:
    """One GENERATED action record per distinct comment request, failed answers included.

    record_id is derived from the request id (a new id, stable across reruns);
    timestamp is ``run_time`` (default: the current time).
    """
    stamp = run_time if run_time is not None else F.current_timestamp()
    answers = comment_answers(replies)
    scored = answers.join(latest_scores(replies), "request_id", "left")
    return conform_actions(
        scored.select(
            name_based_id("action-record", F.col("request_id")).alias("record_id"),
            "run_id",
            "table_name",
            F.col("success").alias("govern_success"),
            F.col("error").alias("govern_error"),
            F.col("evaluation").cast("float").alias("evaluation"),
            F.col("text").alias("sql"),
            F.lit(GENERATED).alias("status"),
            stamp.alias("timestamp"),
        )
    )


def conform_actions(records: DataFrame) -> DataFrame:
    """Action-log columns in order, with their comments; a null record_id or timestamp fails the job."""
    cols = []
    for field in ACTIONS.fields:
        c = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"action record without {field.name}"))).otherwise(c)
        cols.append(c.alias(field.name, metadata=field.metadata))
    return records.select(*cols)


def comment_requests(inventory: DataFrame, run_id: str) -> DataFrame:
    """One request per governed table: the review instruction naming the table."""
    return inventory.select(
        name_based_id("comment-request", F.lit(run_id), F.col("table_name")).alias("request_id"),
        F.lit(run_id).alias("run_id"),
        "table_name",
        comment_prompt(F.col("table_name")).alias("prompt"),
    )


def score_requests(replies: DataFrame, with_prompt: bool = True) -> DataFrame:
    """One judge request per comment answer (failed answers too), holding answer and original prompt."""
    answers = comment_answers(replies)
    out = answers.select(
        name_based_id("score-request", F.col("request_id")).alias("request_id"),
        F.col("request_id").alias("parent_request_id"),
        "run_id",
        "table_name",
        F.col("text").alias("answer"),
    )
    if with_prompt:
        out = out.withColumn(
            "prompt",
            score_prompt(F.col("table_name"), F.col("answer"), comment_prompt(F.col("table_name"))),
        )
    return out


def table_context(
    catalog_tables: DataFrame, catalog_columns: DataFrame, column_samples: DataFrame | None = None
) -> DataFrame:
    """Per governed table: its current comment and its columns as text (name type: comment).

    With ``column_samples`` each column also says what its sampled values look
    like. The column list of a table is bounded by the table's width, so
    gathering it per table is safe; it is sorted by ordinal.
    """
    described = F.concat(
        F.col("column_name"),
        F.lit(" "),
        F.col("data_type"),
        F.when(F.col("comment").isNotNull(), F.concat(F.lit(": "), F.col("comment"))).otherwise(F.lit("")),
    )
    if column_samples is not None:
        catalog_columns = column_statistics(catalog_columns, column_samples)
        described = F.concat(described, F.lit(" ("), statistics_text(), F.lit(")"))
    # One text per position; if a position is listed twice the smallest text
    # wins, so reruns describe the table the same way.
    per_position = catalog_columns.groupBy("full_name", "ordinal").agg(F.min(described).alias("text"))
    columns = per_position.groupBy("full_name").agg(
        F.array_sort(F.collect_list(F.struct("ordinal", "text"))).alias("_cols")
    )
    tables = catalog_tables.where(~F.col("is_temporary")).select("full_name", F.col("comment").alias("current_comment"))
    return tables.join(columns, "full_name", "left").select(
        "full_name",
        "current_comment",
        F.coalesce(F.array_join(F.transform(F.col("_cols"), lambda c: c["text"]), "\n"), F.lit("")).alias("columns"),
    )


def comment_generation_requests(
    catalog_tables: DataFrame, catalog_columns: DataFrame, run_id: str, column_samples: DataFrame | None = None
) -> DataFrame:
    """One request per governed table with the instruction and the table context the model reads."""
    context = table_context(catalog_tables, catalog_columns, column_samples)
    return context.select(
        name_based_id("comment-request", F.lit(run_id), F.col("full_name")).alias("request_id"),
        F.lit(run_id).alias("run_id"),
        F.col("full_name").alias("table_name"),
        comment_prompt(F.col("full_name")).alias("prompt"),
        "current_comment",
        "columns",
    )


def send_requests(requests: DataFrame, ask, batch_rows: int = 64) -> DataFrame:
    """Call a model for each request inside the executors and return raw replies.

    ``ask`` maps a list of prompt texts to a list of (state, attachments)
    pairs, one per prompt; it runs in Arrow batches of ``batch_rows`` requests
    per call, so a cluster asks in parallel rather than one table at a time.
    """
    import pandas as pd

    purpose = "score" if "parent_request_id" in requests.columns else "comment"

    def call(batches):
        for pdf in batches:
            for start in range(0, len(pdf), batch_rows):
                part = pdf.iloc[start : start + batch_rows]
                answers = ask(part["prompt"].tolist())
                yield pd.DataFrame(
                    {
                        "request_id": part["request_id"].values,
                        "parent_request_id": part["parent_request_id"].values
                        if "parent_request_id" in part
                        else [None] * len(part),
                        "run_id": part["run_id"].values,
                        "table_name": part["table_name"].values,
                        "purpose": purpose,
                        "state": [a[0] for a in answers],
                        "attachments": [a[1] for a in answers],
                        "received_at": pd.Timestamp.now(tz="UTC"),
                    }
                )

    cols = [c for c in ["request_id", "parent_request_id", "run_id", "table_name", "prompt"] if c in requests.columns]
    return requests.select(*cols).mapInPandas(call, REPLIES)


def failed_requests(replies: DataFrame) -> DataFrame:
    """Requests whose reply could not be read, per UTC day of receipt, purpose and state."""
    read = reply_fields(distinct_replies(replies)).where(~F.col("success"))
    return read.groupBy(
        utc_floor("received_at", "day").alias("day"),
        "purpose",
        F.coalesce(F.col("state"), F.lit("UNKNOWN")).alias("state"),
    ).agg(F.count(F.lit(1)).alias("requests"))
