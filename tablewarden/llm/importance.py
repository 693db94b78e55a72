"""Draw documents so that they resemble a target text collection, by importance weights of hashed word runs.

Every word and every pair of neighbouring words is a feature, hashed into one of BUCKETS buckets. A bucket's
gain says how much likelier it is in the target than in the corpus; a document's weight is the mean gain of
its features. Gumbel noise is added to the weights, so that taking the highest scores draws documents without
replacement, in proportion to their weights' exponentials.

Texts are handled a batch at a time: joined with a separator, they give all their words in one pass of a
regular expression, and runs that would cross from one document into the next are masked out.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tablewarden.llm.tables import checkpointed
from tablewarden.llm.words import slices
from tablewarden.operators.ordering import with_position

BUCKETS = 10_000

#: A document needs this many words to be drawn.
LEAST_WORDS = 20

#: Separates texts; inside a text it counts as a space, and A to Z are written small.
_SEPARATOR = b"\0"
_PLAIN = bytes(range(256)).lower().replace(_SEPARATOR, b" ")

#: Words in UTF-8: digits, small letters and all characters beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+|\0")


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and bucket of every feature of the texts, and how many words each document has."""
    joined = _SEPARATOR.join((text or "").encode().translate(_PLAIN) for text in texts.to_pylist())
    coded = pa.array(_WORD.findall(joined), pa.binary()).dictionary_encode()
    codes, known = coded.indices.to_numpy().astype(np.int64), coded.dictionary.to_pylist()
    separates = np.array([word == _SEPARATOR for word in known], bool)[codes]
    document = np.searchsorted(np.flatnonzero(separates), np.arange(len(codes)))
    hashes = [crc32(word) for word in known]

    words = np.flatnonzero(~separates)
    firsts = np.flatnonzero(~separates[:-1] & ~separates[1:])
    pairs, which = np.unique(codes[firsts] * len(known) + codes[firsts + 1], return_inverse=True)
    spaced = [b" " + word for word in known]
    first, second = np.divmod(pairs, max(len(known), 1))
    pair_hashes = [crc32(spaced[b], hashes[a]) for a, b in zip(first.tolist(), second.tolist())]

    buckets = np.concatenate([np.array(hashes, np.int64)[codes[words]], np.array(pair_hashes, np.int64)[which]]) % BUCKETS
    return np.concatenate([document[words], document[firsts]]), buckets, np.bincount(document[words], minlength=len(texts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in slices(batches):
        counts += np.bincount(_features(batch.column("text"))[1], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])


def bucket_gains(docs: DataFrame, target: DataFrame) -> np.ndarray:
    """Per bucket, 1000 times the log of its share in ``target`` over its share in ``docs`` (each count plus one), rounded down."""

    def counted(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("text").mapInArrow(_count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias(name))

    counts = np.zeros((2, BUCKETS))
    for k, rows in enumerate((docs, target)):
        for bucket, n in counted(rows, "n").toLocalIterator():
            counts[k, bucket] = n
    (corpus, wanted), (corpus_size, wanted_size) = counts, counts.sum(axis=1)
    return np.floor(1000 * np.log((wanted + 1) * (corpus_size + BUCKETS) / ((corpus + 1) * (wanted_size + BUCKETS)))).astype(np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, carry: list[str] | None = None) -> DataFrame:
    """Each document (its row, or its ``carry`` columns, in ``document``) with n_words, n_features and weight.

    The weight is the mean gain of all features, rounded down; a text without words, empty or null, weighs 0.
    Equal rows are weighed one by one.
    """
    rows = docs.select("text", F.struct(*(carry or ["*"])).alias("document"))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            document, buckets, n_words = _features(batch.column("text"))
            n = np.bincount(document, minlength=len(batch))
            total = np.bincount(document, gains[buckets], minlength=len(batch)).astype(np.int64)
            columns = [batch.column("document"), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))]
            yield pa.RecordBatch.from_arrays(columns, ["document", "n_words", "n_features", "weight"])

    counts = [StructField(name, LongType()) for name in ("n_words", "n_features", "weight")]
    return rows.mapInArrow(weighed, StructType([rows.schema["document"], *counts]))


def gumbel_noise(key: Column, seed: int) -> Column:
    """1000 times a standard Gumbel draw, rounded down; it depends on nothing but seed and key (a null key counts as empty text)."""
    text = F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("double") + 0.5) / float(2**32)
    return F.floor(-1000 * F.log(-F.log(share)))


def draw_like(docs: DataFrame, target: DataFrame, percent: int, seed: int, key: str = "doc_id", carry: list[str] | None = None) -> DataFrame:
    """All documents with n_words, n_features, weight, score and rank; the drawn ones have a rank, from 1.

    Drawn are ``percent`` percent, rounded down, of the documents with LEAST_WORDS words or more: those with
    the highest score, which is the weight plus noise from ``seed`` and the document's ``key``. Equal scores
    go by the lesser key, null first. Both tables need the column text. Without target texts the gains follow from the
    corpus alone; an empty corpus gives no rows.
    """
    carried = carry or docs.columns
    weighed = weigh(docs, bucket_gains(docs, target), list(dict.fromkeys([*carried, key])))
    scored = checkpointed(weighed.withColumn("score", F.col("weight") + gumbel_noise(F.col(f"document.{key}"), seed)))
    eligible = F.col("n_words") >= LEAST_WORDS
    order = [eligible.desc(), F.col("score").desc(), F.col(f"document.{key}").asc_nulls_first()]
    drawn = scored.where(eligible).count() * percent // 100
    return with_position(scored, order, "rank", start=1).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
