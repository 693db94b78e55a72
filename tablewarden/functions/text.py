"""Text predicates and parsers shared by several jobs (all JVM-side expressions)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits with an optional point (or a point
# and digits), optional exponent, white space allowed around it.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def strip_ws(text: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def plain_number(text: Column) -> Column:
    """The text as a float when it is a plain number, else null (no range check)."""
    return F.when(text.rlike(PLAIN_NUMBER), strip_ws(text).try_cast("float"))


def first_line(text: Column) -> Column:
    """Text before the first line break, white space trimmed."""
    return strip_ws(F.regexp_extract(text, r"^([^\n]*)", 1))


def word_list(text: Column) -> Column:
    """Runs of non-white-space characters of the trimmed text (empty array for blank text)."""
    trimmed = strip_ws(text)
    return F.when(trimmed == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )
