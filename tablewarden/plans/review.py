"""Review jobs: the waiting queue, decisions applied to the action log, accepted comments."""

from __future__ import annotations

import logging

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.operators import acceptance, review
from tablewarden.session import new_run_folder
from tablewarden.sinks.action_log import retire_outdated
from tablewarden.sources.tables import open_tables

log = logging.getLogger(__name__)

RESTORE_TO = datetime(2026, 7, 1, tzinfo=timezone.utc)


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records waiting for review, numbered newest first."""
    return review.review_queue(open_tables(spark, data_dir).govern_actions)


def review_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grades, answer kind and allowed actions of each waiting record."""
    return review.review_view(open_tables(spark, data_dir).govern_actions)


def apply_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current status of every action record once reviewer decisions are applied."""
    t = open_tables(spark, data_dir)
    return review.apply_decisions(t.govern_actions, t.review_decisions)


def comment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every accepted proposal before it may run."""
    t = open_tables(spark, data_dir)
    return review.comment_plan(t.govern_actions, t.review_decisions)


def apply_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment each catalog table receives from its latest accepted, valid proposal."""
    t = open_tables(spark, data_dir)
    return review.comment_changes(t.govern_actions, t.review_decisions, t.catalog_tables)


def comment_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applied comments per table with the span each one was current."""
    t = open_tables(spark, data_dir)
    return review.comment_history(t.govern_actions, t.review_decisions, t.catalog_tables)


def decision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records on which reviewers changed their mind, with the final decision."""
    t = open_tables(spark, data_dir)
    return review.decision_conflicts(t.review_decisions, t.govern_actions)


def orphan_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions naming no existing action record."""
    t = open_tables(spark, data_dir)
    return review.orphan_decisions(t.review_decisions, t.govern_actions)


def reviewer_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decisions per reviewer per UTC day, by kind."""
    return review.reviewer_activity(open_tables(spark, data_dir).review_decisions)


def review_backlog_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting records after decisions, by age bucket."""
    t = open_tables(spark, data_dir)
    return review.review_backlog_age(t.govern_actions, t.review_decisions)


def acceptance_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted versus declined proposals per governed table."""
    t = open_tables(spark, data_dir)
    return review.acceptance_by_table(t.govern_actions, t.review_decisions)


def acceptance_model(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Acceptance probability of every waiting proposal, from a model fit on past decisions.

    The fitted model and its held-out area under the ROC curve are saved below the session's shared folder.
    """
    t = open_tables(spark, data_dir)
    fitted = acceptance.fit_acceptance_model(t.govern_actions, t.review_decisions, seed=seed)
    folder = new_run_folder(spark, "acceptance_model")
    acceptance.save_acceptance_model(fitted, folder)
    log.info("held-out AUC %s on %d records; model saved to %s", fitted.holdout_auc, fitted.holdout_rows, folder)
    return acceptance.score_waiting(fitted.model, t.govern_actions, t.review_decisions)


def proposal_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused accepted proposals per day and reason."""
    t = open_tables(spark, data_dir)
    return review.proposal_rejections(t.govern_actions, t.review_decisions)


def comment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables whose comment differs from the latest accepted, valid proposal."""
    t = open_tables(spark, data_dir)
    return review.comment_drift(t.govern_actions, t.review_decisions, t.catalog_tables)


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long decided records waited for their winning decision, per day."""
    t = open_tables(spark, data_dir)
    return review.review_turnaround(t.govern_actions, t.review_decisions)


def comment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment changes made outside governance, and accepted comments that the catalog never got."""
    t = open_tables(spark, data_dir)
    return review.comment_audit(t.comment_changes, t.govern_actions, t.review_decisions)


def restore_comments(spark: SparkSession, data_dir: str, at: datetime = RESTORE_TO) -> DataFrame:
    """The comment each table had at a time, where it has another one now.

    ``tablewarden.sinks.action_log.restore_comments`` also sets them in the catalog.
    """
    t = open_tables(spark, data_dir)
    return review.restored_comments(t.catalog_tables, t.comment_changes, F.lit(at))


def review_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every score, how reviewers decided from it upwards and how much waiting work lies there."""
    t = open_tables(spark, data_dir)
    return review.review_thresholds(t.govern_actions, t.review_decisions)


def retire_outdated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Waiting records with a newer answer for their table, marked in a new state of the log below the shared folder."""
    t = open_tables(spark, data_dir)
    return retire_outdated(t.govern_actions, t.review_decisions, new_run_folder(spark, "action-log"))


def review_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records that came in, were settled and were left waiting, day by day."""
    t = open_tables(spark, data_dir)
    return review.review_backlog_by_day(t.govern_actions, t.review_decisions)


def model_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the model changed its verdict on a table whose comment had stayed the same."""
    t = open_tables(spark, data_dir)
    return review.model_consistency(t.govern_actions, t.comment_changes)
