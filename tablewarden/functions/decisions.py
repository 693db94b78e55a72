"""Reviewer decision values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewarden.schemas import DECISION_VALUES


def decision_value(decision: Column) -> Column:
    """The decision trimmed and upper-cased when it is ACCEPTED, DECLINED or ARCHIVED, else null."""
    value = F.upper(F.trim(decision))
    return F.when(value.isin(*DECISION_VALUES), value)
