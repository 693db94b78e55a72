"""Publishing a table as one CSV file that a folder watcher picks up only when complete.

The file is written aside into a staging folder ``<folder>/<stem>_<id>/``
(which a ``<folder>/*.csv`` glob does not match), then the single part file is
renamed to ``<folder>/<stem>_<id>.csv`` and the staging folder is removed.
File moves use the Hadoop file system of the target path, so the same code
works on local disks, HDFS and cloud stores.

The CSV dialect keeps text exact on a round trip: fields are quoted when they
hold a comma, quote or line break, quotes inside are doubled, white space is
kept, a null is an empty field and an empty text is ``""``.
"""

from __future__ import annotations

import uuid

from py4j.java_gateway import is_instance_of
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
}

# A quoted empty field is read as this marker first (Spark would otherwise turn it
# into null like an unquoted empty field) and then mapped back to empty text.
EMPTY_MARKER = "\ue000empty\ue001"

READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": EMPTY_MARKER,
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def publish_csv(df: DataFrame, folder: str, stem: str, single_file: bool = True) -> str | list[str]:
    """Write ``df`` as ``<folder>/<stem>_<id>.csv`` (header first) and return that path.

    One file means one writing task. The rows are shuffled into a single
    partition for the write only (``repartition(1)``, not ``coalesce(1)``, which
    would also pull the scan, joins and aggregations that produce ``df`` into
    that one task). With ``single_file=False`` every partition
    is written in parallel and moved into place as ``<stem>_<id>_<n>.csv``
    (each with its header), and the list of paths is returned; use it for
    tables too large for one writer. Earlier files in the folder are untouched.
    """
    return publish_together({folder: df}, stem, single_file)[folder]


def publish_together(tables: dict[str, DataFrame], stem: str, single_file: bool = True) -> dict[str, str | list[str]]:
    """Publish one table to each folder; none shows before all are written. Returns the paths by folder.

    All tables share the id in their file names. Moving the complete files into
    place takes one rename each.
    """
    unique = uuid.uuid4().hex
    staged = {folder: _write_aside(df, f"{folder.rstrip('/')}/{stem}_{unique}", single_file) for folder, df in tables.items()}
    return {folder: _move_into_place(tables[folder].sparkSession, staging, single_file) for folder, staging in staged.items()}


def _write_aside(df: DataFrame, staging: str, single_file: bool) -> str:
    out = df.repartition(1) if single_file else df
    out.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(staging)
    return staging


def _move_into_place(spark: SparkSession, staging: str, single_file: bool) -> str | list[str]:
    fs, staging_path = _fs(spark, staging)
    parts = sorted(
        (s.getPath() for s in fs.listStatus(staging_path) if s.getPath().getName().endswith(".csv")),
        key=lambda p: p.getName(),
    )
    if single_file and len(parts) != 1:
        raise RuntimeError(f"expected one CSV part in {staging}, found {len(parts)}")
    targets = [f"{staging}.csv"] if single_file else [f"{staging}_{n:05d}.csv" for n in range(len(parts))]
    has_checksums = is_instance_of(spark.sparkContext._gateway, fs, "org.apache.hadoop.fs.ChecksumFileSystem")
    for part, target in zip(parts, targets):
        _, target_path = _fs(spark, target)
        if not fs.rename(part, target_path):
            raise RuntimeError(f"could not move {part} to {target}")
        if has_checksums:
            checksum = fs.getChecksumFile(target_path)
            if fs.exists(checksum):
                fs.delete(checksum, False)
    fs.delete(staging_path, True)
    return targets[0] if single_file else targets


def read_published(spark: SparkSession, path: str | list[str], schema: T.StructType) -> DataFrame:
    """Read published CSV file(s) back with the declared schema (never inferred).

    Empty fields read as null and quoted empty fields as empty text.
    """
    raw = spark.read.schema(schema).options(**READ_OPTIONS).csv(path)
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            c = F.when(c == F.lit(EMPTY_MARKER), F.lit("")).otherwise(c)
        cols.append(c.alias(field.name, metadata=field.metadata))
    return raw.select(*cols)
