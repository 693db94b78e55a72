"""Repeatable record sampling for manual audits.

Inclusion is a hash draw of (seed, record_id): each record is in or out on its
own, independent of other rows and of partitioning, so the same seed always
returns the same records and the filter runs inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewarden.functions.draws import TWO_POW_60, draw


def audit_sample(actions: DataFrame, fraction: float = 0.01, seed: int | str = 0) -> DataFrame:
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    threshold = int(fraction * TWO_POW_60)
    return actions.where(draw(seed, F.col("record_id"), "audit") < F.lit(threshold)).select(
        "record_id", "table_name", "status", "evaluation", "sql", "timestamp"
    )
