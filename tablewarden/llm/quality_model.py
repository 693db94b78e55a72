"""Quality classifier: gradient-boosted trees over statistics of the text.

Spark ML grows the trees from histograms of the binned statistics. The fitted trees
are then laid out as flat arrays, one row per tree, and a batch of documents walks
down all trees at once with numpy.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tablewarden.llm.tables import checkpointed, stored, training_labels
from tablewarden.llm.text_statistics import SHAPES, text_counts
from tablewarden.llm.words import by_slices

FOLDS, HELD_OUT = 5, 0
GOOD_FROM = 0.3

#: At most this many labelled documents are used for fitting.
TRAINING_ROWS = 40_000


@F.arrow_udf(ArrayType(DoubleType()))
@by_slices
def text_shape(texts: pa.Array) -> pa.Array:
    """The SHAPES of each text and the logarithm of its number of words."""
    found = text_counts(texts, shapes=True)
    table = np.column_stack([*[found[name] for name in SHAPES], np.log1p(found["n_words"])]).astype(float)
    return pa.ListArray.from_arrays(np.arange(len(texts) + 1, dtype=np.int32) * table.shape[1], pa.array(table.ravel()))


@dataclass(frozen=True)
class FlatTrees:
    """Trees as arrays [tree, node]; node 0 is the root and a leaf points to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int

    @classmethod
    def of(cls, model: GBTClassificationModel) -> FlatTrees:
        """Lay out a fitted Spark model; each leaf's value includes the weight of its tree."""
        most = max(tree.numNodes for tree in model.trees)
        shape = (len(model.trees), most)
        feature, left, right = (np.zeros(shape, np.int64) for _ in range(3))
        threshold, value = np.zeros(shape), np.zeros(shape)
        for t, (tree, weight) in enumerate(zip(model.trees, model.treeWeights)):
            waiting, used = [(tree._call_java("rootNode"), 0)], 1
            while waiting:
                node, at = waiting.pop()
                left[t, at] = right[t, at] = at
                value[t, at] = weight * node.prediction()
                if node.subtreeDepth():
                    feature[t, at], threshold[t, at] = node.split().featureIndex(), node.split().threshold()
                    left[t, at], right[t, at] = used, used + 1
                    waiting += [(node.leftChild(), used), (node.rightChild(), used + 1)]
                    used += 2
        return cls(feature, threshold, left, right, value, max(tree.depth for tree in model.trees))

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of statistics."""
        tree = np.arange(len(self.feature))
        at = np.zeros((len(rows), len(tree)), np.int64)
        for _ in range(self.depth):
            goes_left = np.take_along_axis(rows, self.feature[tree, at], 1) <= self.threshold[tree, at]
            at = np.where(goes_left, self.left[tree, at], self.right[tree, at])
        return 1 / (1 + np.exp(-2 * self.value[tree, at].sum(1)))


def fit(shapes: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> FlatTrees | float:
    """Fit on up to ``rows`` labelled documents outside the held-out fold.

    ``shapes`` has doc_id and shape. With labels of one kind only, returns that
    label as the score of every document; with none, 0.5.
    """
    known = F.broadcast(training_labels(labels, "quality", FOLDS, HELD_OUT, rows))
    training = checkpointed(
        shapes.join(known, F.col("doc_id") == F.col("label_id")).select(
            array_to_vector("shape").alias("features"), F.col("label").cast("double").alias("label")
        )
    )
    kinds = [row.label for row in training.select("label").distinct().collect()]
    if len(kinds) < 2:
        return float(kinds[0]) if kinds else 0.5
    return FlatTrees.of(GBTClassifier(maxIter=10, maxDepth=4, stepSize=0.4, seed=7).fit(training))


def score_column(model: FlatTrees | float, shape: Column) -> Column:
    """The model's score of a column of statistics."""
    if isinstance(model, float):
        return F.lit(model)

    @F.arrow_udf(DoubleType())
    def probability(rows: pa.Array) -> pa.Array:
        return pa.array(model.probability(rows.flatten().to_numpy().reshape(len(rows), -1)))

    return probability(shape)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, score (0 to 1, higher is better), predicted.

    Only the text is used for the score. Null and empty texts get the score of a text
    without words. Equal rows are all returned; a null doc_id is never used for fitting.
    """
    shapes = stored(docs.select("doc_id", text_shape("text").alias("shape")), "quality-model")
    score = score_column(fit(shapes, labels), F.col("shape"))
    return shapes.select("doc_id", score.alias("score")).withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))
