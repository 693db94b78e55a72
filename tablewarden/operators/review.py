"""Review of action records: the waiting queue, reviewer decisions and accepted comments.

Decisions are an append-only log. The current status of a record is its
stored status overridden by its winning decision: the counted decision with
the latest ``decided_at``, ties to the greater ``decision_id``, applied
whatever the record's status was (last write wins). No table is updated in
place; every state is derived with joins and aggregations.

Winning decisions and latest proposals are ``max(struct(...))`` aggregates,
which Spark combines inside each task before shuffling, so one record or table
with very many rows does not land whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.functions.decisions import decision_value
from tablewarden.functions.grading import (
    allowed_actions,
    answer_kind,
    is_proposal,
    score_grade,
    success_grade,
    usable_score,
)
from tablewarden.functions.time import UNIT_MICROS, utc_floor
from tablewarden.operators.ordering import with_last, with_next, with_position, with_running_sums
from tablewarden.operators.report import ACTION_COLUMNS
from tablewarden.schemas import ACCEPTED, ARCHIVED, DECLINED, GENERATED, OUTDATED


def waiting(actions: DataFrame) -> DataFrame:
    """Records whose status is exactly GENERATED (case and white space matter)."""
    return actions.where(F.col("status") == F.lit(GENERATED))


def review_queue(actions: DataFrame) -> DataFrame:
    """Waiting records numbered from 1: newest first, equal times by record_id ascending."""
    numbered = with_position(
        waiting(actions).select(*ACTION_COLUMNS),
        [F.col("timestamp").desc_nulls_last(), F.col("record_id").asc_nulls_last()],
        name="position",
        start=1,
    )
    return numbered.select("position", *ACTION_COLUMNS)


def review_view(actions: DataFrame) -> DataFrame:
    """Screen data per waiting record: grades, answer kind and the actions allowed."""
    return waiting(actions).select(
        "record_id",
        "run_id",
        "table_name",
        "timestamp",
        "status",
        "evaluation",
        "govern_error",
        success_grade(F.col("govern_success")).alias("success_grade"),
        score_grade(F.col("evaluation")).alias("score_grade"),
        answer_kind(F.col("sql")).alias("answer_kind"),
        allowed_actions(F.col("sql")).alias("allowed_actions"),
    )


# ---------------------------------------------------------------- decisions


def counted_decisions(decisions: DataFrame) -> DataFrame:
    """Decisions with a usable value (ACCEPTED, DECLINED or ARCHIVED after trim and upper-case)."""
    return decisions.select(
        "decision_id", "record_id", "decided_at", decision_value(F.col("decision")).alias("value")
    ).where(F.col("value").isNotNull())


def winning_decisions(decisions: DataFrame) -> DataFrame:
    """Per record: the winning decision's value and time, and how many decisions counted."""
    return (
        counted_decisions(decisions)
        .groupBy("record_id")
        .agg(
            F.max(F.struct("decided_at", "decision_id", "value")).alias("_win"),
            F.count(F.lit(1)).alias("decision_count"),
        )
        .select(
            "record_id",
            F.col("_win.value").alias("decision"),
            F.col("_win.decided_at").alias("decided_at"),
            "decision_count",
        )
    )


def decided_actions(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """The action log with decisions applied: every record once, with its current status.

    Extra columns: previous_status (as stored), decided_at (winning decision or
    null) and decision_count (0 when none). Decisions naming unknown records
    find no partner in the left join and vanish.
    """
    wins = winning_decisions(decisions)
    return actions.join(wins, "record_id", "left").select(
        *[c for c in ACTION_COLUMNS if c != "status"],
        F.coalesce(F.col("decision"), F.col("status")).alias("status"),
        F.col("status").alias("previous_status"),
        "decided_at",
        F.coalesce(F.col("decision_count"), F.lit(0)).cast("bigint").alias("decision_count"),
    )


def apply_decisions(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    return decided_actions(actions, decisions).select(
        "record_id", "status", "previous_status", "decided_at", "decision_count"
    )


def orphan_decisions(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Decisions whose record_id names no action record (exact comparison)."""
    known = actions.select("record_id")
    return decisions.join(known, "record_id", "left_anti").select(
        "decision_id", "record_id", "decision", "decided_at", "reviewer"
    )


def reviewer_activity(decisions: DataFrame) -> DataFrame:
    value = decision_value(F.col("decision"))
    return decisions.groupBy("reviewer", utc_floor("decided_at", "day").alias("day")).agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(value == F.lit(ACCEPTED)).alias("accepted"),
        F.count_if(value == F.lit(DECLINED)).alias("declined"),
        F.count_if(value == F.lit(ARCHIVED)).alias("archived"),
    )


def decision_conflicts(decisions: DataFrame, actions: DataFrame) -> DataFrame:
    """Records on which counted decisions took two or more different values.

    Two aggregation levels, both partial: per (record, second) then per record.
    The latest second carries its own decision count, which tells whether the
    two latest decisions share their time.
    """
    counted = counted_decisions(decisions)
    per_second = counted.groupBy("record_id", "decided_at").agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.struct("decision_id", "value")).alias("top"),
        F.bool_or(F.col("value") == F.lit(ACCEPTED)).alias("acc"),
        F.bool_or(F.col("value") == F.lit(ARCHIVED)).alias("arc"),
        F.bool_or(F.col("value") == F.lit(DECLINED)).alias("dec"),
    )
    per_record = per_second.groupBy("record_id").agg(
        F.sum("n").alias("decisions"),
        F.max(F.struct("decided_at", "n", "top")).alias("last"),
        F.bool_or("acc").alias("acc"),
        F.bool_or("arc").alias("arc"),
        F.bool_or("dec").alias("dec"),
    )
    # Distinct values in ascending order: ACCEPTED < ARCHIVED < DECLINED.
    values = F.array_compact(
        F.array(
            F.when(F.col("acc"), F.lit(ACCEPTED)),
            F.when(F.col("arc"), F.lit(ARCHIVED)),
            F.when(F.col("dec"), F.lit(DECLINED)),
        )
    )
    conflicts = per_record.select(
        "record_id",
        F.col("decisions").cast("bigint").alias("decisions"),
        values.alias("decision_values"),
        F.col("last.top.value").alias("final_decision"),
        (F.col("last.n") >= 2).alias("same_second"),
    ).where(F.size("decision_values") >= 2)
    return conflicts.join(actions.select("record_id"), "record_id", "left_semi")


def review_backlog_age(actions: DataFrame, decisions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """Waiting records after decisions, by age bucket (as of T, default the latest record time)."""
    t = as_of if as_of is not None else actions.select(F.max("timestamp")).scalar()
    backlog = decided_actions(actions, decisions).where(F.col("status") == F.lit(GENERATED))
    age = F.unix_micros(t) - F.unix_micros(F.col("timestamp"))
    day = UNIT_MICROS["day"]
    bucket = (
        F.when(age < F.lit(day), F.lit("under_1d"))
        .when(age < F.lit(7 * day), F.lit("1d_7d"))
        .when(age < F.lit(30 * day), F.lit("7d_30d"))
        .otherwise(F.lit("over_30d"))
    )
    return backlog.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records"), F.min("timestamp").alias("oldest")
    )


def acceptance_by_table(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted versus declined proposals per table, after decisions."""
    decided = decided_actions(actions, decisions).where(
        F.col("table_name").isNotNull()
        & F.col("status").isin(ACCEPTED, DECLINED)
        & is_proposal(F.col("sql"))
    )
    return (
        decided.groupBy("table_name")
        .agg(
            F.count_if(F.col("status") == F.lit(ACCEPTED)).alias("accepted"),
            F.count_if(F.col("status") == F.lit(DECLINED)).alias("declined"),
        )
        .withColumn(
            "acceptance_rate",
            F.col("accepted").cast("double") / (F.col("accepted") + F.col("declined")).cast("double"),
        )
    )


# ---------------------------------------------------------------- accepted comments

# A single COMMENT ON TABLE statement and nothing else: keywords in any case,
# a name without white space or quotes, IS, one single-quoted literal in which a
# quote only appears doubled, an optional semicolon, surrounding white space.
# Its repeats never give back what they matched, so a long text needs no deep stack.
COMMENT_STATEMENT = r"(?i)^\s*COMMENT\s+ON\s+TABLE\s+([^\s'\"]+)\s+IS\s*'([^']*+(?:''[^']*+)*+)'\s*;?\s*\z"


def rejection_reason() -> Column:
    """Why the proposal of a record can't be applied: NO_SQL, BAD_FORM, OTHER_TABLE or BACKSLASH; null if it can."""
    sql = F.col("sql")
    name, literal = (F.regexp_extract(sql, COMMENT_STATEMENT, group) for group in (1, 2))
    same_table = F.coalesce(F.lower(name) == F.lower(F.col("table_name")), F.lit(False))
    return (
        F.when(~is_proposal(sql), F.lit("NO_SQL"))
        .when(~sql.rlike(COMMENT_STATEMENT), F.lit("BAD_FORM"))
        .when(~same_table, F.lit("OTHER_TABLE"))
        .when(F.instr(literal, "\\") > 0, F.lit("BACKSLASH"))
    )


def proposed_comment() -> Column:
    """The comment that a record's proposal sets, if it can be applied."""
    return F.replace(F.regexp_extract("sql", COMMENT_STATEMENT, 2), F.lit("''"), F.lit("'"))


def plan_comments(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted records with a verdict on their proposal, and the time it was accepted.

    Columns: record_id, table_name, verdict (planned / rejected), comment_text,
    reason (see ``rejection_reason``; null when planned) and effective_at
    (winning decision time, else the record time).
    """
    accepted = decided_actions(actions, decisions).where(F.col("status") == F.lit(ACCEPTED))
    return accepted.select(
        "record_id",
        "table_name",
        rejection_reason().alias("reason"),
        proposed_comment().alias("comment_text"),
        F.coalesce(F.col("decided_at"), F.col("timestamp")).alias("effective_at"),
    ).select(
        "record_id",
        "table_name",
        F.when(F.col("reason").isNull(), F.lit("planned")).otherwise(F.lit("rejected")).alias("verdict"),
        F.when(F.col("reason").isNull(), F.col("comment_text")).alias("comment_text"),
        "reason",
        "effective_at",
    )


def comment_plan(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    return plan_comments(actions, decisions).select("record_id", "table_name", "verdict", "comment_text", "reason")


def _governed_catalog(catalog_tables: DataFrame) -> DataFrame:
    return catalog_tables.where(~F.col("is_temporary")).select(
        "full_name", F.lower(F.col("full_name")).alias("_name_key"), F.col("comment").alias("old_comment")
    )


def comment_changes(actions: DataFrame, decisions: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Per catalog table with planned proposals: its comment before and the one to set.

    The new comment is that of the latest planned proposal (effective time, then
    record_id). Tables are matched by full name ignoring case; proposals for
    tables outside the catalog are not applied.
    """
    tables = _governed_catalog(catalog_tables)
    name_key = F.lower("table_name").alias("_name_key")
    planned = decided_actions(actions, decisions).where((F.col("status") == F.lit(ACCEPTED)) & rejection_reason().isNull())
    latest = planned.groupBy(name_key).agg(
        F.max(F.struct(F.coalesce("decided_at", "timestamp").alias("effective_at"), "record_id", "decided_at")).alias("_last")
    )
    latest = latest.join(tables, "_name_key", "left_semi").select("_name_key", F.col("_last.record_id").alias("record_id"), "_last")
    # The texts stay where they are: one short row per catalog table is sent to them. Where a record_id has
    # several records, only those count that were accepted at the latest time.
    proposals = actions.select(name_key, "record_id", "table_name", "sql", "status", "timestamp")
    accepted_then = (F.col("status") == F.lit(ACCEPTED)) & F.col("timestamp").eqNullSafe(F.col("_last.effective_at"))
    chosen = F.col("_last.decided_at").isNotNull() | accepted_then
    texts = proposals.join(F.broadcast(latest), ["_name_key", "record_id"]).groupBy("_name_key", "record_id").agg(
        F.max(F.when(chosen & rejection_reason().isNull(), proposed_comment())).alias("new_comment")
    )
    return tables.join(texts, "_name_key").select("full_name", "old_comment", "new_comment", "record_id")


def comment_history(actions: DataFrame, decisions: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Each applied proposal per catalog table with the span its comment was current."""
    planned = plan_comments(actions, decisions).where(F.col("verdict") == F.lit("planned"))
    matched = planned.join(
        _governed_catalog(catalog_tables), F.lower(F.col("table_name")) == F.col("_name_key")
    ).select("full_name", "record_id", "comment_text", F.col("effective_at").alias("valid_from"))
    chained = with_next(
        matched,
        group=["full_name"],
        order=[F.col("valid_from").asc_nulls_last(), F.col("record_id").asc_nulls_last()],
        carry=["valid_from"],
    )
    return chained.select(
        "full_name", "record_id", "comment_text", "valid_from", F.col("next_valid_from").alias("valid_to")
    )


def proposal_rejections(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Accepted proposals the comment plan refused, per UTC day of acceptance and reason."""
    rejected = plan_comments(actions, decisions).where(F.col("verdict") == F.lit("rejected"))
    return rejected.groupBy(utc_floor("effective_at", "day").alias("day"), "reason").agg(
        F.count(F.lit(1)).alias("proposals")
    )


def comment_drift(actions: DataFrame, decisions: DataFrame, catalog_tables: DataFrame) -> DataFrame:
    """Catalog tables whose current comment is not the one their latest accepted proposal set.

    A difference means the comment was changed outside governance, or the
    accepted comment has not been applied yet.
    """
    changes = comment_changes(actions, decisions, catalog_tables)
    return changes.where(~F.col("old_comment").eqNullSafe(F.col("new_comment"))).select(
        "full_name",
        F.col("old_comment").alias("current_comment"),
        F.col("new_comment").alias("governed_comment"),
        "record_id",
    )


def review_turnaround(actions: DataFrame, decisions: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per UTC day of the winning decision: decided records and the approximate median and p90
    of hours from record creation to that decision (negative when decided before creation)."""
    decided = decided_actions(actions, decisions).where(F.col("decided_at").isNotNull())
    hours = (F.unix_micros(F.col("decided_at")) - F.unix_micros(F.col("timestamp"))) / F.lit(3600 * 1_000_000)
    return (
        decided.groupBy(utc_floor("decided_at", "day").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.percentile_approx(hours, [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("day", "records", F.col("_q")[0].alias("p50_hours"), F.col("_q")[1].alias("p90_hours"))
    )


def comment_audit(changes: DataFrame, actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Each comment change with the proposal behind it, and the proposals no change came from.

    A change is GOVERNED by the latest planned proposal for its table (ignoring
    case) with exactly its new comment, accepted at or before it; otherwise it came
    from OUTSIDE. Proposals that explain no change are NOT_RECORDED. Proposals and
    changes go into one table, in which each change looks back at the last
    proposal; a table with very many changes is spread over tasks.
    """

    def same_comment(table: str, comment: str) -> Column:
        name = F.lower(F.col(table))
        return F.md5(F.concat(F.length(name).cast("string"), F.lit(":"), name, F.col(comment)))

    columns = ["full_name", "change_id", "changed_at", "changed_by"]
    proposals = plan_comments(actions, decisions).where(F.col("verdict") == F.lit("planned"))
    proposed = proposals.select(
        same_comment("table_name", "comment_text").alias("comment_key"),
        F.col("effective_at").alias("at"),
        F.col("record_id").alias("proposal"),
    )
    changed = changes.select(
        same_comment("full_name", "new_comment").alias("comment_key"),
        F.col("changed_at").alias("at"),
        F.struct(*columns).alias("change"),
    )
    order = [F.col("at").asc(), F.col("proposal").asc_nulls_last()]
    timeline = proposed.unionByName(changed, allowMissingColumns=True)
    explained = with_last(timeline, "comment_key", order, "proposal", "record_id").where(F.col("change").isNotNull())
    audited = explained.select(
        "change.*", "record_id", F.when(F.col("record_id").isNull(), F.lit("OUTSIDE")).otherwise(F.lit("GOVERNED")).alias("finding")
    )
    used = audited.where(F.col("record_id").isNotNull()).select("record_id").distinct()
    unused = proposals.join(used, "record_id", "left_anti").select(
        F.col("table_name").alias("full_name"), "record_id", F.lit("NOT_RECORDED").alias("finding")
    )
    return audited.unionByName(unused, allowMissingColumns=True)


def restored_comments(catalog_tables: DataFrame, changes: DataFrame, at: Column) -> DataFrame:
    """Tables whose comment differs from what it was at a time: (full_name, current_comment, restored_comment, later_changes).

    The comment then was that of the last change up to ``at``; before a table's
    first change, what that change replaced; without changes, the current one.
    Late entries of the change log count by their own time. A null
    ``restored_comment`` means that the table had none.
    """
    earlier = F.col("changed_at") <= at
    log = changes.groupBy(F.lower("full_name").alias("_name_key")).agg(
        F.max(F.when(earlier, F.struct("changed_at", "change_id", "new_comment"))).alias("_last"),
        F.min(F.struct("changed_at", "change_id", "old_comment")).alias("_first"),
        F.count_if(~earlier).alias("later_changes"),
    )
    tables = _governed_catalog(catalog_tables).withColumnRenamed("old_comment", "current_comment")
    restored = F.when(F.col("_last").isNotNull(), F.col("_last.new_comment")).otherwise(F.col("_first.old_comment"))
    return (
        tables.join(log, "_name_key")
        .select("full_name", "current_comment", restored.alias("restored_comment"), "later_changes")
        .where(~F.col("current_comment").eqNullSafe(F.col("restored_comment")))
    )


def review_thresholds(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """How reviewers decided above each possible score threshold, and the waiting work it would settle.

    One row per score of a decided proposal. The log is first reduced to one row
    per different score; their counts are then summed from the highest score down.
    """
    status = F.col("status")
    scored = decided_actions(actions, decisions).where(is_proposal(F.col("sql")))
    scored = scored.withColumn("threshold", usable_score(F.col("evaluation"))).where(F.col("threshold").isNotNull())
    counts = {"accepted": ACCEPTED, "declined": DECLINED, "waiting": GENERATED}
    # Adding zero turns a negative zero into zero.
    per_score = scored.groupBy((F.col("threshold") + F.lit(0).cast("float")).alias("threshold")).agg(
        *[F.count_if(status == F.lit(value)).alias(name) for name, value in counts.items()]
    )
    decided = (F.col("accepted") + F.col("declined") > 0).alias("decided")
    sums = with_running_sums(per_score.select("*", decided), [F.col("threshold").desc()], list(counts))
    accepted = F.col("accepted").cast("double")
    total = sums.select(F.max("accepted")).scalar()
    return sums.where("decided").select(
        "threshold",
        *counts,
        (accepted / (F.col("accepted") + F.col("declined"))).alias("precision"),
        F.try_divide(accepted, total).alias("recall"),
    )


def outdated_records(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Waiting records for whose table the model has given a newer answer since: (record_id, table_name, newer_answers, newest_record_id, status).

    Records are compared by time, then record_id. A running count of the answers
    over all tables in this order tells how many follow a record, without
    gathering a busy table in one task.
    """
    records = decided_actions(actions, decisions).where(F.col("table_name").isNotNull())
    answered = F.col("sql").isNotNull()
    records = records.select(
        F.lower("table_name").alias("name_key"), "timestamp", "record_id", "table_name", "status",
        answered.alias("answered"), answered.cast("bigint").alias("answers"),
    )
    counted = with_running_sums(records, [F.col(c).asc() for c in ("name_key", "timestamp", "record_id")], ["answers"])
    tables = counted.where("answered").groupBy("name_key").agg(
        F.max("answers").alias("all_answers"), F.max(F.struct("timestamp", "record_id")).alias("newest")
    )
    newer = F.col("all_answers") - F.col("answers")
    return counted.where(F.col("status") == F.lit(GENERATED)).join(tables, "name_key").where(newer > 0).select(
        "record_id", "table_name", newer.alias("newer_answers"), F.col("newest.record_id").alias("newest_record_id"), F.lit(OUTDATED).alias("status")
    )


def review_backlog_by_day(actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per UTC day: records that came in, were settled, and were left waiting at its end.

    The log is reduced to one row per day before days are summed up in order.
    """
    settled = counted_decisions(decisions).groupBy("record_id").agg(F.min("decided_at").alias("settled_at"))
    records = waiting(actions).select("record_id", "timestamp").join(settled, "record_id", "left")
    settled_at = F.when(F.col("settled_at").isNotNull(), F.greatest("settled_at", "timestamp"))
    moves = F.array(
        F.struct(utc_floor("timestamp", "day").alias("day"), F.lit(1).alias("came_in"), F.lit(0).alias("settled")),
        F.struct(utc_floor(settled_at, "day").alias("day"), F.lit(0).alias("came_in"), F.lit(1).alias("settled")),
    )
    per_day = records.select(F.inline(moves)).where(F.col("day").isNotNull()).groupBy("day").agg(
        F.sum("came_in").alias("came_in"), F.sum("settled").alias("settled")
    )
    days = per_day.agg(F.explode(F.sequence(F.min("day"), F.max("day"), F.expr("interval 1 day"))).alias("day"))
    filled = days.join(per_day, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("came_in", "settled")])
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return filled.withColumn("waiting", F.sum(F.col("came_in") - F.col("settled")).over(so_far))


def model_consistency(actions: DataFrame, changes: DataFrame) -> DataFrame:
    """Per table, how often two answers in a row gave different verdicts though the comment hadn't changed.

    Answers and real comment changes go into one timeline per table. Each answer
    looks back at the last change and ahead at the next answer; both work in
    slices, so a busy table is spread over tasks.
    """
    answers = actions.where(F.col("table_name").isNotNull() & F.col("sql").isNotNull()).select(
        F.lower("table_name").alias("table_name"), F.col("timestamp").alias("at"), "record_id", (~is_proposal(F.col("sql"))).alias("sufficient")
    )
    changed = changes.where(~F.col("old_comment").eqNullSafe(F.col("new_comment"))).select(
        F.lower("full_name").alias("table_name"), F.col("changed_at").alias("at"), F.col("changed_at").alias("change")
    )
    order = [F.col("at").asc(), F.col("record_id").asc_nulls_first()]  # a change comes before an answer of the same time
    timeline = with_last(answers.unionByName(changed, allowMissingColumns=True), "table_name", order, "change", "last_change")
    answered = timeline.where(F.col("record_id").isNotNull()).drop("change")
    pairs = with_next(answered, ["table_name"], order, ["record_id", "sufficient", "last_change"]).where(F.col("next_record_id").isNotNull())
    same_comment = F.coalesce(F.col("next_last_change") <= F.col("at"), F.lit(True))
    return (
        pairs.where(same_comment)
        .groupBy("table_name")
        .agg(F.count(F.lit(1)).alias("pairs"), F.count_if(F.col("sufficient") != F.col("next_sufficient")).alias("reversals"))
        .withColumn("reversal_rate", F.col("reversals") / F.col("pairs"))
    )
