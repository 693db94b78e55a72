"""Toxicity classifier: a factorization machine over hashed terms.

A term is a word in lower case without the punctuation around it, hashed into one of
BUCKETS buckets. A text is described by which buckets occur in it. The machine gives
each bucket a weight and each pair of buckets an interaction, the product of two short
vectors; so a harsh word can weigh more beside the mention of a group than alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from tablewarden.llm.tables import checkpointed, training_labels
from tablewarden.llm.words import by_slices, split_words, string_hashes

FOLDS, HELD_OUT = 3, 1
TOXIC_FROM = 0.7

BUCKETS = 1 << 20
PUNCTUATION = ".,;:!?\"'()[]{}<>#*$%&|@~`^_=+-/\\"

#: At most this many labelled documents are used for fitting.
TRAINING_ROWS = 40_000

#: The buckets that tell the labels apart best enter the machine, and each must occur in some documents.
TERMS, LEAST_DOCUMENTS = 1024, 4


def term_buckets(texts: pa.Array, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (text, bucket) without repeats, ordered by text; only buckets in the sorted ``among`` if given."""
    found = split_words(texts)
    coded = found.words.dictionary_encode()
    terms = pc.utf8_trim(pc.utf8_lower(coded.dictionary), characters=PUNCTUATION)
    buckets = (string_hashes(terms) % np.uint64(BUCKETS)).astype(np.int64)
    wanted = pc.binary_length(terms).to_numpy(zero_copy_only=False) > 0
    if among is not None:
        wanted &= np.isin(buckets, among)
    codes = coded.indices.to_numpy()
    used = wanted[codes] if len(codes) else np.empty(0, bool)
    pairs = np.unique(found.documents[used] * BUCKETS + buckets[codes[used]])
    return pairs // BUCKETS, pairs % BUCKETS


@F.arrow_udf(ArrayType(IntegerType()))
@by_slices
def _buckets(texts: pa.Array) -> pa.Array:
    text, bucket = term_buckets(texts)
    starts = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(starts, pa.array(bucket.astype(np.int32)))


@dataclass(frozen=True)
class FactorizationMachine:
    """Weights and interaction vectors of the sorted ``buckets``."""

    buckets: np.ndarray
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def probability(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic; an empty text has only the intercept."""
        text, bucket = term_buckets(texts, self.buckets)
        at = np.searchsorted(self.buckets, bucket)
        margin = self.intercept + np.bincount(text, self.weights[at], minlength=len(texts))
        for factor in self.factors[at].T:
            total = np.bincount(text, factor, minlength=len(texts))
            margin += (total**2 - np.bincount(text, factor**2, minlength=len(texts))) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def telling_buckets(training: DataFrame) -> list[int]:
    """The buckets whose presence depends most on the label, by the chi-squared statistic."""
    per_label = {row.label: row.n for row in training.groupBy("label").agg(F.count("*").alias("n")).collect()}
    clean, toxic = (float(per_label[label]) for label in (0, 1))
    a, b = F.col("in_toxic"), F.col("in_clean")
    present = a + b
    chi = (a * clean - b * toxic) ** 2 / (present * (clean + toxic - present + 1))
    ranked = (
        training.select("label", F.explode("terms").alias("bucket"))
        .groupBy("bucket")
        .agg(F.sum(F.col("label").cast("double")).alias("in_toxic"), F.sum(1.0 - F.col("label")).alias("in_clean"))
        .where(present >= LEAST_DOCUMENTS)
        .orderBy(chi.desc(), "bucket")
        .limit(TERMS)
    )
    return sorted(row.bucket for row in ranked.collect())


def fit(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FactorizationMachine:
    """Fit on up to ``rows`` labelled documents outside the held-out fold.

    With labels of one kind only, or none, the machine scores every text alike:
    near 0, near 1, or 0.5.
    """
    known = F.broadcast(training_labels(labels, "toxic", FOLDS, HELD_OUT, rows))
    training = checkpointed(
        docs.select("doc_id", "text")
        .join(known, F.col("doc_id") == F.col("label_id"))
        .select("label", _buckets("text").alias("terms"))
    )
    kinds = [row.label for row in training.select("label").distinct().collect()]
    buckets = telling_buckets(training) if len(kinds) == 2 else []
    if not buckets:
        intercept = 0.0 if len(kinds) != 1 else (30.0 if kinds[0] else -30.0)
        return FactorizationMachine(np.empty(0, np.int64), intercept, np.empty(0), np.empty((0, 1)))
    present = CountVectorizerModel.from_vocabulary(
        [str(b) for b in buckets], inputCol="terms", outputCol="features", binary=True
    ).transform(training.withColumn("terms", F.col("terms").cast("array<string>")))
    machine = FMClassifier(factorSize=4, maxIter=40, stepSize=0.2, regParam=1e-4, initStd=0.01, seed=7).fit(
        checkpointed(present.select("features", F.col("label").cast("double").alias("label")))
    )
    return FactorizationMachine(
        np.array(buckets), machine.intercept, machine.linear.toArray(), machine.factors.toArray()
    )


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, score (0 to 1, higher is more toxic), predicted.

    Only the text is used for the score; null and empty texts score like a text
    without any known term. Equal rows are all returned, and a null doc_id is never
    used for fitting.
    """
    machine = fit(docs, labels)

    @F.arrow_udf(DoubleType())
    @by_slices
    def probability(texts: pa.Array) -> pa.Array:
        return pa.array(machine.probability(texts))

    return docs.select("doc_id", probability("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= TOXIC_FROM).cast("int")
    )
