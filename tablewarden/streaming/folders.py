"""Batch-keyed folders: how the streaming jobs write results exactly once without a row-update format.

``foreachBatch`` runs at least once per micro-batch; writing a batch's output
to ``<root>/batch_<id>/`` with overwrite makes a replay replace its own first
attempt instead of adding to it. A folder is complete once Spark's job commit
has written its ``_SUCCESS`` marker; readers only look at complete folders.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_BATCH = re.compile(r"^batch_(\d+)$")


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_{batch_id:012d}"


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as its own type."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_batches(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batch folders below ``root`` whose write has committed, ascending."""
    fs, jroot = file_system(spark, root)
    if not fs.exists(jroot):
        return []
    out = []
    for status in fs.listStatus(jroot):
        m = _BATCH.match(status.getPath().getName())
        if m and status.isDirectory():
            success = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(success):
                out.append(int(m.group(1)))
    return sorted(out)


def read_batches(
    spark: SparkSession,
    root: str,
    schema: T.StructType,
    below: int | None = None,
    only: int | None = None,
    above: int | None = None,
) -> DataFrame:
    """Rows of the complete batch folders (all, id < ``below``, id > ``above``, or just ``only``)."""
    ids = complete_batches(spark, root)
    if below is not None:
        ids = [i for i in ids if i < below]
    if above is not None:
        ids = [i for i in ids if i > above]
    if only is not None:
        ids = [i for i in ids if i == only]
    if not ids:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[batch_folder(root, i) for i in ids])


def remove_batches(spark: SparkSession, root: str, ids: list[int]) -> None:
    """Delete batch folders this job wrote and no longer needs."""
    fs, _ = file_system(spark, root)
    for i in ids:
        _, jpath = file_system(spark, batch_folder(root, i))
        fs.delete(jpath, True)
