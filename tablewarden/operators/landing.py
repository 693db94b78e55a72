"""Checks of the landing files before ingestion, over a table of their text lines.

``landing_lines`` holds one row per line of each file (file_path, line_no,
line). File-level facts are one aggregation per file; line-level checks join
each line to its file's facts (one row per file, so a very large file is split
across tasks by the join rather than gathered in one window).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewarden.operators.conform import convert
from tablewarden.schemas import ENTITY_SCHEMAS, ORDERS
from tablewarden.sources.csv_text import (
    declared_header,
    field_count,
    is_blank,
    normalized_header,
    text_fields,
)

# landing/<entity>/<name>.csv directly in the folder is what the folder's *.csv glob picks up.
GLOB_MATCH = r"^landing/[^/]+/[^/]+\.csv$"


TEXT = T.StringType()


def _entity_header_list() -> Column:
    pairs = []
    for entity in ENTITY_SCHEMAS:
        pairs += [F.lit(entity), F.lit(declared_header(entity))]
    return F.create_map(*pairs)


def file_checks(lines: DataFrame) -> DataFrame:
    """Per file: entity folder, whether the glob matches, whether the header is the declared one, data lines."""
    per_file = lines.groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("_header"),
        F.count_if((F.col("line_no") > 1) & ~is_blank(F.col("line"))).alias("data_lines"),
    )
    entity = F.regexp_extract(F.col("file_path"), r"^landing/([^/]+)/", 1)
    expected = F.element_at(_entity_header_list(), entity)
    return per_file.select(
        "file_path",
        entity.alias("entity"),
        F.col("file_path").rlike(GLOB_MATCH).alias("matched"),
        F.coalesce(normalized_header(F.col("_header")) == expected, F.lit(False)).alias("header_ok"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
    )


def _data_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    return lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line"))).join(files, "file_path")


def landing_line_errors(lines: DataFrame) -> DataFrame:
    """Data lines of ingestible files with the wrong field count or a value that does not convert.

    One pass over the lines: each line is split into as many fields as the
    widest declared schema and checked against its own entity's columns.
    """
    files = file_checks(lines).where(F.col("matched") & F.col("header_ok")).select("file_path", "entity")
    widest = max(len(s.fields) for s in ENTITY_SCHEMAS.values())
    rows = _data_lines(lines, files).withColumn("_f", text_fields(F.col("line"), widest))
    entity = F.col("entity")
    expected_count = F.lit(None).cast("int")
    first_bad = F.lit(None).cast("string")
    for name, schema in ENTITY_SCHEMAS.items():
        bad_here = F.lit(None).cast("string")
        for i, field in reversed(list(enumerate(schema.fields))):
            text = F.col(f"_f.f{i + 1}")
            bad = text.isNotNull() & convert(text, TEXT, field.dataType).isNull()
            bad_here = F.when(bad, F.lit(field.name)).otherwise(bad_here)
        expected_count = F.when(entity == F.lit(name), F.lit(len(schema.fields))).otherwise(expected_count)
        first_bad = F.when(entity == F.lit(name), bad_here).otherwise(first_bad)
    count_ok = field_count(F.col("line")) == expected_count
    return rows.select(
        "file_path",
        "line_no",
        "entity",
        F.when(~count_ok, F.lit("FIELD_COUNT")).when(first_bad.isNotNull(), F.lit("BAD_VALUE")).alias("reason"),
        F.when(count_ok, first_bad).alias("field"),
        "line",
    ).where(F.col("reason").isNotNull())


def conform_order_lines(lines: DataFrame) -> DataFrame:
    """Order lines converted without failing; bad_fields names the fields that did not convert.

    Files: under landing/orders/ with the header exactly as declared. Lines:
    after the header and not blank.
    """
    header = declared_header("orders")
    files = (
        lines.where((F.col("line_no") == 1) & (F.col("line") == F.lit(header)))
        .where(F.col("file_path").startswith("landing/orders/"))
        .select("file_path")
    )
    data = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line"))).join(files, "file_path")
    fields = data.withColumn("_f", text_fields(F.col("line"), len(ORDERS.fields)))
    converted = []
    flags = []
    for i, field in enumerate(ORDERS.fields):
        text = F.col(f"_f.f{i + 1}")
        value = convert(text, TEXT, field.dataType)
        converted.append(value.cast(field.dataType).alias(field.name, metadata=field.metadata))
        flags.append(F.when(text.isNotNull() & value.isNull(), F.lit(field.name)))
    return fields.select("file_path", "line_no", *converted, F.array_compact(F.array(*flags)).alias("bad_fields"))


def store_apart(conformed: DataFrame, folder: str) -> DataFrame:
    """Write rows to ``folder`` in one pass and read them back; those with bad fields lie in a folder of their own.

    The folders are named ``quarantined=true`` and ``quarantined=false``.
    """
    rows = conformed.withColumn("quarantined", F.size("bad_fields") > 0)
    rows.write.mode("errorifexists").partitionBy("quarantined").parquet(folder)
    return conformed.sparkSession.read.schema(rows.schema).parquet(folder).select(conformed.columns)


def repeated_deliveries(lines: DataFrame) -> DataFrame:
    """Landing files with the same rows as another file of their folder: ingesting both would double them.

    Two files are the same delivery when their first lines are equal and their
    other lines, blank ones aside, are equal and as frequent, in any order. Their
    fingerprint is the number of these lines and two sums of 60-bit hashes, which
    tasks add up in parts. Every file but the one with the least path is returned.
    """
    later = (F.col("line_no") > 1) & ~is_blank(F.col("line"))
    digest = F.md5(F.col("line"))

    def hash_sum(start: int) -> Column:
        number = F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)")
        return F.sum(F.when(later, number))

    files = lines.where(F.col("file_path").rlike(GLOB_MATCH)).groupBy("file_path").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(later).alias("data_lines"),
        hash_sum(1).alias("one"),
        hash_sum(16).alias("other"),
    )
    folder = F.regexp_extract("file_path", r"^(.*)/", 1)
    same = ["folder", "header_key", "data_lines", "one", "other"]
    files = files.where("data_lines > 0").select("*", folder.alias("folder"), F.md5("header").alias("header_key"))
    first = files.groupBy(*same).agg(F.min("file_path").alias("first_path"), F.count(F.lit(1)).alias("files")).where("files > 1")
    return files.join(first, same).where(F.col("file_path") != F.col("first_path")).select(
        "file_path", "first_path", F.regexp_extract("file_path", r"^landing/([^/]+)/", 1).alias("entity"), "data_lines"
    )
