"""Dashboard and run reports over the action log.

Every report is one hash aggregation: Spark computes partial aggregates inside
each scan task (map-side combine) and shuffles only one row per group and task,
so a table that owns a large share of the records does not overload one task.
Per-group "latest record" picks use ``max(struct(...))`` rather than a window,
for the same reason: it is a partial aggregate, not a sort of the whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.grading import is_proposal, score_grade, usable_score
from tablewarden.functions.text import first_line
from tablewarden.functions.time import UNIT_MICROS, utc_floor

ACTION_COLUMNS = [
    "record_id",
    "run_id",
    "table_name",
    "govern_success",
    "govern_error",
    "evaluation",
    "sql",
    "status",
    "timestamp",
]


def governance_scan(actions: DataFrame) -> DataFrame:
    """The whole action log, all nine columns, unchanged."""
    return actions.select(*ACTION_COLUMNS)


def status_counts(actions: DataFrame, unit: str = "hour") -> DataFrame:
    """Records per status per UTC time bucket; the bucket column is named after the unit.

    Statuses are grouped exactly as stored; a null status is its own group and
    shows 0 because only non-null statuses are counted.
    """
    return actions.groupBy(utc_floor("timestamp", unit).alias(unit), F.col("status")).agg(
        F.count("status").alias("record_count")
    )


def tables_by_day(actions: DataFrame) -> DataFrame:
    """Distinct non-null table names per UTC day (names compared exactly)."""
    return actions.groupBy(utc_floor("timestamp", "day").alias("day")).agg(
        F.countDistinct("table_name").alias("table_count")
    )


def approx_tables_by_day(actions: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct table names per UTC day.

    The sketch is a fixed-size partial aggregate, so no (day, table) pairs are
    shuffled; 2^``sketch_bits`` registers give a standard error below 1%.
    """
    return actions.groupBy(utc_floor("timestamp", "day").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("table_name", sketch_bits)).cast("double").alias("table_estimate")
    )


def tables_latest_day(actions: DataFrame) -> DataFrame:
    """Distinct table names on the latest UTC day that has records (one row).

    The latest day is fetched first as one number, so the day's rows are then
    selected by a plain range on ``timestamp``: the parquet scan receives the
    bounds and skips every row group outside that day instead of reading the
    whole log.
    """
    day = utc_floor("timestamp", "day")
    latest = actions.select(F.max(F.unix_micros(day))).first()[0]
    if latest is None:
        return actions.where(F.lit(False)).groupBy(day.alias("day")).agg(
            F.countDistinct("table_name").alias("table_count")
        )
    start = F.timestamp_micros(F.lit(latest))
    end = F.timestamp_micros(F.lit(latest + UNIT_MICROS["day"]))
    return (
        actions.where((F.col("timestamp") >= start) & (F.col("timestamp") < end))
        .groupBy(day.alias("day"))
        .agg(F.countDistinct("table_name").alias("table_count"))
    )


def score_grades_by_day(actions: DataFrame) -> DataFrame:
    return actions.groupBy(
        utc_floor("timestamp", "day").alias("day"), score_grade(F.col("evaluation")).alias("score_grade")
    ).agg(F.count(F.lit(1)).alias("record_count"))


def error_breakdown(actions: DataFrame) -> DataFrame:
    """Failed requests per UTC day by the first line of their error text."""
    return (
        actions.where(F.col("govern_error").isNotNull())
        .groupBy(
            utc_floor("timestamp", "day").alias("day"),
            first_line(F.col("govern_error")).alias("error_kind"),
        )
        .agg(F.count(F.lit(1)).alias("record_count"))
    )


def run_summary(actions: DataFrame) -> DataFrame:
    """One row per run: records, distinct tables, successes, failures, answers by kind, mean usable score, span.

    Two partial aggregation levels, per (run, table) then per run, count the
    distinct tables without expanding rows for a distinct aggregate.
    """
    sql = F.col("sql")
    score = usable_score(F.col("evaluation")).cast("double")
    per_table = (
        actions.where(F.col("run_id").isNotNull())
        .groupBy("run_id", "table_name")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_if(F.col("govern_success")).alias("succeeded"),
            F.count_if(~F.coalesce(F.col("govern_success"), F.lit(False))).alias("failed"),
            F.count_if(sql == F.lit("SUFFICIENT")).alias("sufficient"),
            F.count_if(is_proposal(sql)).alias("proposals"),
            F.sum(score).alias("_score_sum"),
            F.count(score).alias("_score_n"),
            F.min("timestamp").alias("started"),
            F.max("timestamp").alias("ended"),
        )
    )
    return per_table.groupBy("run_id").agg(
        F.sum("records").cast("bigint").alias("records"),
        F.count("table_name").alias("table_count"),
        F.sum("succeeded").cast("bigint").alias("succeeded"),
        F.sum("failed").cast("bigint").alias("failed"),
        F.sum("sufficient").cast("bigint").alias("sufficient"),
        F.sum("proposals").cast("bigint").alias("proposals"),
        (F.sum("_score_sum") / F.sum("_score_n")).alias("mean_score"),
        F.min("started").alias("started"),
        F.max("ended").alias("ended"),
    )


def latest_per_key(df: DataFrame, key: str, order: list[str], carry: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple, with ``carry`` columns.

    Implemented as ``max(struct(order..., carry...))``: a partial aggregate, so
    a key holding a large share of the rows is combined inside each task.
    """
    fields = order + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return df.groupBy(key).agg(best).select(key, "_best.*")


def latest_action_per_table(actions: DataFrame) -> DataFrame:
    """Per exact table name, its most recent record (latest timestamp, then greatest record_id)."""
    picked = latest_per_key(
        actions.where(F.col("table_name").isNotNull()),
        "table_name",
        ["timestamp", "record_id"],
        ["run_id", "status", "evaluation", "sql"],
    )
    return picked.select("table_name", "record_id", "run_id", "timestamp", "status", "evaluation", "sql")


def repeated_proposals(actions: DataFrame) -> DataFrame:
    """(table, proposal text) pairs proposed in two or more records.

    Aggregated per (table, text, run) first, then per (table, text), so the
    distinct run count needs no row expansion.
    """
    per_run = (
        actions.where(F.col("table_name").isNotNull() & is_proposal(F.col("sql")))
        .groupBy("table_name", "sql", "run_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )
    return (
        per_run.groupBy("table_name", "sql")
        .agg(
            F.sum("n").cast("bigint").alias("times"),
            F.count("run_id").alias("runs"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .where(F.col("times") >= 2)
    )


def score_quantiles_by_day(actions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 90th percentile of usable scores (0 to 1 inclusive).

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges
    sketches across tasks; its rank error is at most n / accuracy.
    """
    ev = F.col("evaluation")
    usable = actions.where(ev.isNotNull() & ~F.isnan(ev) & (ev >= 0) & (ev <= 1))
    return (
        usable.groupBy(utc_floor("timestamp", "day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("scores"),
            F.percentile_approx(ev, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("day", "scores", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )
