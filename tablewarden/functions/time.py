"""Time buckets computed on epoch microseconds, so they are UTC whatever the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNIT_MICROS = {
    "second": 1_000_000,
    "minute": 60 * 1_000_000,
    "hour": 3600 * 1_000_000,
    "day": 86400 * 1_000_000,
}


def utc_floor(ts: Column | str, unit: str) -> Column:
    """Truncate a timestamp to the start of its UTC second, minute, hour or day."""
    if unit not in UNIT_MICROS:
        raise ValueError(f"unsupported time unit {unit!r}; use one of {sorted(UNIT_MICROS)}")
    step = F.lit(UNIT_MICROS[unit]).cast("bigint")
    micros = F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def whole_days_between(earlier: Column, later: Column) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down (int)."""
    gap = F.unix_micros(later) - F.unix_micros(earlier)
    day = F.lit(UNIT_MICROS["day"]).cast("bigint")
    return ((gap - F.pmod(gap, day)) / day).cast("int")
