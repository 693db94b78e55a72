"""Conform a frame to a declared schema: declared columns by name, in declared order, cast.

Extra columns are dropped, a missing declared column fails before any data is
read, and each output column carries the declared column comment. How values
that do not convert are handled is chosen by ``on_bad``:

* ``fail`` - the job stops with an error naming the column and the value;
* ``null`` - the value becomes null;
* ``quarantine`` - the value becomes null and ``bad_fields`` lists, in
  declared order, the columns whose input was not null but did not convert.

Conversion is one projection of JVM expressions (``try_cast`` and, for
``fail``, ``raise_error``), so it does not depend on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_TEXT_FORMAT = "yyyy-MM-dd HH:mm:ss"


class SchemaMismatch(ValueError):
    """A declared column is missing from the frame being conformed."""


def _resolve(df: DataFrame, name: str) -> str | None:
    if name in df.columns:
        return name
    lowered = {c.lower(): c for c in df.columns}
    return lowered.get(name.lower())


def convert(value: Column, source_type: T.DataType, target: T.DataType) -> Column:
    """``value`` as ``target``, null when it does not convert.

    Text becomes a timestamp only in the form yyyy-MM-dd HH:mm:ss (read in the
    session time zone, UTC for this library); other conversions are casts.
    """
    if isinstance(source_type, T.StringType) and isinstance(target, T.TimestampType):
        return F.try_to_timestamp(value, F.lit(TIMESTAMP_TEXT_FORMAT))
    if source_type == target:
        return value
    return value.try_cast(target)


def conform(df: DataFrame, schema: T.StructType, on_bad: str = "fail") -> DataFrame:
    if on_bad not in ("fail", "null", "quarantine"):
        raise ValueError("on_bad must be 'fail', 'null' or 'quarantine'")
    missing = [f.name for f in schema.fields if _resolve(df, f.name) is None]
    if missing:
        raise SchemaMismatch(f"Schema validation failed: missing column(s) {', '.join(missing)}")
    source_types = {f.name: f.dataType for f in df.schema.fields}
    out: list[Column] = []
    bad_flags: list[Column] = []
    for field in schema.fields:
        src_name = _resolve(df, field.name)
        src = F.col(f"`{src_name}`")
        converted = convert(src, source_types[src_name], field.dataType)
        bad = src.isNotNull() & converted.isNull()
        if on_bad == "fail":
            message = F.concat(
                F.lit(f"cannot convert column {field.name} to {field.dataType.simpleString()}: "),
                src.cast("string"),
            )
            converted = F.when(bad, F.raise_error(message)).otherwise(converted)
        bad_flags.append(F.when(bad, F.lit(field.name)))
        out.append(converted.cast(field.dataType).alias(field.name, metadata=field.metadata))
    if on_bad == "quarantine":
        out.append(F.array_compact(F.array(*bad_flags)).alias("bad_fields"))
    return df.select(*out)
