"""Grades and answer kinds shown on the review screen."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RED, YELLOW, GREEN = "red", "yellow", "green"
SUFFICIENT = "SUFFICIENT"
YELLOW_LIMIT = 0.7


def score_grade(evaluation: Column) -> Column:
    """red: null, NaN or negative; yellow: at most 0.7 (0.7 included); green otherwise."""
    return (
        F.when(evaluation.isNull() | F.isnan(evaluation) | (evaluation < 0), F.lit(RED))
        .when(evaluation <= F.lit(YELLOW_LIMIT).cast("float"), F.lit(YELLOW))
        .otherwise(F.lit(GREEN))
    )


def success_grade(govern_success: Column) -> Column:
    """green when the comment request completed, red when it failed or is unknown."""
    return F.when(govern_success, F.lit(GREEN)).otherwise(F.lit(RED))


def is_proposal(sql: Column) -> Column:
    """An answer that proposes a statement: present and not exactly SUFFICIENT."""
    return sql.isNotNull() & (sql != F.lit(SUFFICIENT))


def answer_kind(sql: Column) -> Column:
    return (
        F.when(sql.isNull(), F.lit("ERROR"))
        .when(sql == F.lit(SUFFICIENT), F.lit(SUFFICIENT))
        .otherwise(F.lit("PROPOSAL"))
    )


def allowed_actions(sql: Column) -> Column:
    return F.when(is_proposal(sql), F.lit("ACCEPT,DECLINE")).otherwise(F.lit("ARCHIVE"))


def usable_score(evaluation: Column) -> Column:
    """The score when it is a real judgement (not null, not NaN, not negative), else null."""
    return F.when(evaluation.isNotNull() & ~F.isnan(evaluation) & (evaluation >= 0), evaluation)
