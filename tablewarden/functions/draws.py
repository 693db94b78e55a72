"""Repeatable pseudo-random draws: a pure function of (seed, key, salt).

A draw hashes the text ``seed|key|salt`` with MD5 and reads the first 60 bits
as an unsigned integer. Because it depends on nothing but its inputs, generated
rows are the same at any partition count and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_60 = 1 << 60


def draw(seed: int | str, key: Column, salt: str) -> Column:
    """Uniform integer in [0, 2^60) for this seed, key and salt (bigint)."""
    text = F.concat_ws("|", F.lit(str(seed)), key.cast("string"), F.lit(salt))
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("bigint")


def draw_below(seed: int | str, key: Column, salt: str, n: int | Column) -> Column:
    """Integer in [0, n), close to uniform for n far below 2^60."""
    bound = n if isinstance(n, Column) else F.lit(n)
    return F.pmod(draw(seed, key, salt), bound.cast("bigint"))


def draw_between(seed: int | str, key: Column, salt: str, lo: int, hi: int) -> Column:
    """Integer in [lo, hi], both ends included."""
    return F.lit(lo) + draw_below(seed, key, salt, hi - lo + 1)


def draw_choice(seed: int | str, key: Column, salt: str, values: list[str]) -> Column:
    """One of ``values``, each about equally likely."""
    options = F.array(*[F.lit(v) for v in values])
    return F.element_at(options, (draw_below(seed, key, salt, len(values)) + 1).cast("int"))


def draw_unit(seed: int | str, key: Column, salt: str) -> Column:
    """Uniform double in [0, 1)."""
    return draw(seed, key, salt) / F.lit(float(TWO_POW_60))
