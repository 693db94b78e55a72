"""CSV text handling as column expressions: headers, field splitting and field counts.

Fields follow standard CSV quoting: a field may be wrapped in double quotes,
inside which a doubled quote stands for one quote and commas are plain text.
Splitting uses Spark's own CSV parser (``from_csv``) on each line, so it runs
in the JVM inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.functions.text import strip_ws
from tablewarden.schemas import ENTITY_SCHEMAS, column_names

CSV_OPTIONS = {"escape": '"', "quote": '"', "sep": ",", "mode": "PERMISSIVE"}

# A quoted field (with doubled quotes inside), closed or running to the end of the line. Only a quote at
# the start of a field opens one; repeats never give back what they matched, so long lines need no deep stack.
QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+(?:"|$)'


def declared_header(entity: str) -> str:
    return ",".join(column_names(ENTITY_SCHEMAS[entity]))


def normalized_header(line: Column) -> Column:
    """Header names split on commas, each trimmed and lower-cased, joined back with commas."""
    return F.array_join(F.transform(F.split(line, ","), lambda n: F.lower(strip_ws(n))), ",")


def text_fields(line: Column, count: int) -> Column:
    """The first ``count`` fields of a CSV line as a struct of strings f1..f<count>.

    Missing trailing fields are null, surplus fields are ignored and an empty
    field is null.
    """
    schema = T.StructType([T.StructField(f"f{i + 1}", T.StringType()) for i in range(count)])
    return F.from_csv(line, schema.simpleString(), CSV_OPTIONS)


def field_count(line: Column) -> Column:
    """Number of fields of a CSV line (commas inside quoted fields do not count)."""
    unquoted = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.size(F.split(unquoted, ",", -1))


def is_blank(line: Column) -> Column:
    return strip_ws(line) == F.lit("")
