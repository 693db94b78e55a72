"""Written intermediate tables, lookups of checked size, and the training labels.

Every operator of this package reads its rows from columns it selects itself and
carries the caller's row along in one struct column, so extra columns of any name
can't clash with the operator's own.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.session import checkpoint_ready, new_run_folder, shared_folder

#: Tables up to this size, written as text, may be broadcast; larger ones are joined by a shuffle.
LOOKUP_BYTES = 64_000_000


_temporary: ContextVar[list[str] | None] = ContextVar("temporary", default=None)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[list[str]]:
    """Remove the folders that ``stored`` writes inside the block when it ends.

    Yields the list of these folders; one that is taken off the list stays. Results that still read them
    must be written before the end.
    """
    folders: list[str] = []
    outer = _temporary.set(folders)
    try:
        yield folders
    finally:
        _temporary.reset(outer)
        for folder in folders:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` as Parquet in the shared folder and read them back, so that no later job computes them again."""
    folder = new_run_folder(rows.sparkSession, purpose)
    if (folders := _temporary.get()) is not None:
        folders.append(folder)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def checkpointed(rows: DataFrame) -> DataFrame:
    """A reliable checkpoint, for small tables that several jobs read; Spark removes it once it is out of use."""
    shared_folder(rows.sparkSession)
    checkpoint_ready(rows.sparkSession)
    return rows.checkpoint()


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a written table is no larger than LOOKUP_BYTES."""
    size = table.agg(F.sum(F.octet_length(F.struct("*").cast("string")))).first()[0]
    return (size or 0) <= LOOKUP_BYTES


def lookup(table: DataFrame) -> DataFrame:
    """A written table, to be broadcast if it is no larger than LOOKUP_BYTES; beyond that it is joined by a shuffle."""
    return F.broadcast(table) if fits_broadcast(table) else table


def with_lookup(rows: DataFrame, table: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join a written ``table`` with one row per key; null keys match each other.

    A table too large to be broadcast is joined by adaptive execution, which splits hot keys.
    """
    side = table.select(*[F.col(k).alias(f"_lookup_{k}") for k in keys], *[c for c in table.columns if c not in keys])
    matches = F.lit(True)
    for k in keys:
        matches &= F.col(k).eqNullSafe(F.col(f"_lookup_{k}"))
    return rows.join(lookup(side), matches, how).drop(*[f"_lookup_{k}" for k in keys])


def text_key(text: Column) -> Column:
    """A 128-bit key that equal texts share; null and empty texts share one."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def texts_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """(key, text) for each different ``key`` of the written table ``wanted`` that is the ``text_key`` of a text of ``docs``.

    If the keys may be broadcast, no other text is shuffled. Each task sends a text once, however many copies it has.
    """
    rows, keys = docs.select(text_key(F.col("text")).alias("key"), "text"), wanted.select("key")
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))
    return rows.groupBy("key").agg(F.first("text").alias("text")).join(keys, "key", "left_semi")


def fold(doc_id: Column, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo the number of folds (a null id is in fold 0)."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds, F.lit(0)).cast("int")


def training_labels(labels: DataFrame, label: str, folds: int, held_out: int, most: int) -> DataFrame:
    """At most ``most`` labelled ids outside the held-out fold: (label_id, label).

    The ids come in the order of a hash, so the choice is even over the table and
    the same in every run. Ids without a label, and ids labelled both ways, are
    left out. The result is bounded by ``most`` and may be broadcast.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & (fold(F.col("doc_id"), folds) != held_out))
    return (
        usable.groupBy(F.col("doc_id").alias("label_id"))
        .agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where("label = _most")
        .drop("_most")
        .orderBy(F.xxhash64("label_id"), "label_id")
        .limit(most)
    )
