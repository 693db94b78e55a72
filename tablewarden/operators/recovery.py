"""Rescue landing files that ingestion refuses only because their header columns are in another order.

Their rows are published anew with the columns in declared order, one file for each refused one. A new
file's name follows from the refused file's path, so a repeated run, or one that goes on after a failure,
publishes only what is not there yet. The refused files themselves are left as they are.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewarden.operators.landing import file_checks
from tablewarden.schemas import ENTITY_SCHEMAS, column_names
from tablewarden.sources.csv_text import declared_header, is_blank, normalized_header, text_fields
from tablewarden.streaming.folders import file_system

WIDEST = max(len(schema.fields) for schema in ENTITY_SCHEMAS.values())


def _by_entity(values: dict[str, Column]) -> Column:
    return F.element_at(F.create_map(*[part for name, value in values.items() for part in (F.lit(name), value)]), F.col("entity"))


def refused_files(lines: DataFrame) -> DataFrame:
    """Landing files that ingestion refuses: file_path, entity, header, missing, unknown, recoverable, file_id.

    ``missing`` are declared columns that the header lacks, ``unknown`` its names that are not declared or
    come a second time. A file without either is recoverable. One without a first line has a null header
    and lacks all columns; files of an unknown folder lack none, and aren't recoverable.
    """
    headers = lines.where("line_no = 1").groupBy("file_path").agg(F.max("line").alias("header"))
    refused = file_checks(lines).where("matched and not header_ok").select("file_path", "entity").join(headers, "file_path", "left")
    declared = _by_entity({e: F.array(*map(F.lit, column_names(s))) for e, s in ENTITY_SCHEMAS.items()})
    names = F.coalesce(F.split(normalized_header(F.col("header")), ","), F.array().cast("array<string>"))
    refused = refused.withColumn("names", names).withColumn("declared", declared)
    again = F.expr("filter(names, (name, i) -> not coalesce(array_contains(declared, name), false) or array_position(names, name) <= i)")
    return refused.select(
        "file_path",
        "entity",
        "header",
        F.coalesce(F.array_except("declared", "names"), F.array().cast("array<string>")).alias("missing"),
        again.alias("unknown"),
        F.coalesce(F.array_sort("names") == F.array_sort("declared"), F.lit(False)).alias("recoverable"),
        F.xxhash64("file_path").alias("file_id"),
    )


def recovered_rows(lines: DataFrame) -> DataFrame:
    """Data lines of the recoverable files: file_path, line_no, entity, fields (text, in declared order).

    Blank lines are left out. Empty and missing fields are null, surplus ones are dropped, and no value is converted.
    """
    files = refused_files(lines).where("recoverable")
    files = files.select("file_path", "entity", F.split(normalized_header(F.col("header")), ",").alias("names"))
    rows = lines.where((F.col("line_no") > 1) & ~is_blank(F.col("line"))).join(files, "file_path")
    rows = rows.withColumn("found", text_fields(F.col("line"), WIDEST))
    found = F.array(*[F.col(f"found.f{i + 1}") for i in range(WIDEST)])

    def ordered(entity: str) -> Column:
        return F.array(*[F.get("found", F.array_position("names", F.lit(name)).cast("int") - 1) for name in column_names(ENTITY_SCHEMAS[entity])])

    fields = F.lit(None).cast("array<string>")
    for entity in ENTITY_SCHEMAS:
        fields = F.when(F.col("entity") == entity, ordered(entity)).otherwise(fields)
    return rows.withColumn("found", found).select("file_path", "line_no", "entity", fields.alias("fields"))


def publish_recovered(lines: DataFrame, landing_folder: str) -> list[str]:
    """Publish every recoverable file anew as ``<landing_folder>/<entity>/recovered_<id>.csv``; returns the new paths.

    Files published before are left out. All new files are written aside first, each by one task that
    streams its lines in order, and then moved into place, so a folder watcher only ever sees whole files.
    """
    spark, root = lines.sparkSession, landing_folder.rstrip("/")
    fs, pattern = file_system(spark, f"{root}/*/recovered_*.csv")
    there = [(status.getPath().getName()[len("recovered_") : -len(".csv")],) for status in fs.globStatus(pattern) or []]
    files = refused_files(lines).where("recoverable").select("file_path", "entity", "file_id")
    files = files.join(spark.createDataFrame(there, "name string"), F.hex("file_id") == F.col("name"), "left_anti")

    quoted = F.transform("fields", lambda f: F.coalesce(F.concat(F.lit('"'), F.replace(f, F.lit('"'), F.lit('""')), F.lit('"')), F.lit("")))
    data = recovered_rows(lines).join(files.select("file_path", "file_id"), "file_path")
    headers = files.select("entity", "file_id", F.lit(0).alias("line_no"), _by_entity({e: F.lit(declared_header(e)) for e in ENTITY_SCHEMAS}).alias("value"))
    rows = headers.union(data.select("entity", "file_id", "line_no", F.array_join(quoted, ",").alias("value")))
    # Numbers name the folders of the write, so it keeps the order of the lines below.
    entities = {entity: i for i, entity in enumerate(ENTITY_SCHEMAS)}
    rows = rows.select(_by_entity({e: F.lit(i) for e, i in entities.items()}).alias("entity_no"), "file_id", "line_no", "value")
    rows = rows.repartition("entity_no", "file_id").sortWithinPartitions("entity_no", "file_id", "line_no").drop("line_no")
    staging = f"{root}/recovering_{uuid.uuid4().hex}"
    rows.write.partitionBy("entity_no", "file_id").option("lineSep", "\n").text(staging)

    published = []
    for entity, number in entities.items():
        _, parts = file_system(spark, f"{staging}/entity_no={number}/file_id=*/part-*")
        found = list(fs.globStatus(parts) or [])
        if found:
            fs.mkdirs(file_system(spark, f"{root}/{entity}")[1])
        for part in (status.getPath() for status in found):
            file_id = int(part.getParent().getName().split("=")[1])
            target = f"{root}/{entity}/recovered_{file_id % 2**64:X}.csv"
            if not fs.rename(part, file_system(spark, target)[1]):
                raise RuntimeError(f"could not move {part} to {target}")
            published.append(target)
    fs.delete(file_system(spark, staging)[1], True)
    return published
