"""How likely a waiting proposal is to be accepted, learned from past review decisions.

Labels: proposals whose status after decisions is ACCEPTED (1) or DECLINED (0).
Features use only what a reviewer sees when the record arrives: the score, the
proposal text (its form and length), the table name and the time. The model
is a logistic regression from Spark ML, trained with distributed gradient
aggregation; a fifth of the labelled records, chosen by a hash draw of
(seed, record_id), is held out to report the area under the ROC curve.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewarden.functions.draws import draw_unit
from tablewarden.functions.grading import is_proposal
from tablewarden.operators.ordering import materialize
from tablewarden.operators.review import COMMENT_STATEMENT, decided_actions
from tablewarden.schemas import ACCEPTED, DECLINED, GENERATED

NUMERIC_FEATURES = [
    "f_score",
    "f_has_score",
    "f_score_high",
    "f_well_formed",
    "f_same_table",
    "f_fenced",
    "f_backslash",
    "f_log_length",
    "f_hour",
    "f_weekday",
]


def proposal_features(df: DataFrame) -> DataFrame:
    """Review-time features of each record (never its decisions or status)."""
    ev = F.col("evaluation").cast("double")
    usable = ev.isNotNull() & ~F.isnan(ev) & (ev >= 0)
    sql = F.col("sql")
    name = F.regexp_extract(sql, COMMENT_STATEMENT, 1)
    return df.withColumns(
        {
            "f_score": F.when(usable, F.least(ev, F.lit(1.0))).otherwise(F.lit(0.0)),
            "f_has_score": usable.cast("double"),
            "f_score_high": (usable & (ev > 0.7)).cast("double"),
            "f_well_formed": sql.rlike(COMMENT_STATEMENT).cast("double"),
            "f_same_table": F.coalesce(F.lower(name) == F.lower(F.col("table_name")), F.lit(False)).cast("double"),
            "f_fenced": F.coalesce(sql.contains("```"), F.lit(False)).cast("double"),
            "f_backslash": F.coalesce(F.instr(sql, "\\") > 0, F.lit(False)).cast("double"),
            "f_log_length": F.log1p(F.coalesce(F.length(sql), F.lit(0)).cast("double")),
            "f_hour": F.hour("timestamp").cast("double"),
            "f_weekday": F.dayofweek("timestamp").cast("double"),
            "f_table": F.coalesce(F.lower(F.col("table_name")), F.lit("")),
        }
    )


def _pipeline() -> Pipeline:
    hasher = FeatureHasher(inputCols=["f_table"], outputCol="f_table_vec", numFeatures=1 << 10)
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["f_table_vec"], outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0, labelCol="label")
    return Pipeline(stages=[hasher, assembler, lr])


@dataclass
class AcceptanceModel:
    model: PipelineModel
    holdout_auc: float | None
    train_rows: int
    holdout_rows: int


def fit_acceptance_model(actions: DataFrame, decisions: DataFrame, seed: int = 0) -> AcceptanceModel:
    """Fit on four fifths of the labelled proposals and report the AUC on the rest.

    The labelled features are computed once (checkpointed), hash-partitioned and
    sorted by record_id: training, the held-out counts and the evaluation all
    read that copy, and every gradient sum adds the same rows in the same order,
    so the same data and seed give the same model.
    """
    state = decided_actions(actions, decisions)
    labelled = materialize(
        proposal_features(state.where(F.col("status").isin(ACCEPTED, DECLINED) & is_proposal(F.col("sql"))))
        .select(
            "record_id",
            *NUMERIC_FEATURES,
            "f_table",
            (F.col("status") == F.lit(ACCEPTED)).cast("double").alias("label"),
            (draw_unit(seed, F.col("record_id"), "holdout") < F.lit(0.2)).alias("_held_out"),
        )
        .repartition("record_id")
        .sortWithinPartitions("record_id")
    )
    train = labelled.where(~F.col("_held_out"))
    test = labelled.where(F.col("_held_out"))
    sizes = {
        r["_held_out"]: r
        for r in labelled.groupBy("_held_out")
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("label").alias("classes"))
        .collect()
    }
    train_rows = sizes[False]["n"] if False in sizes else 0
    test_rows = sizes[True]["n"] if True in sizes else 0
    model = _pipeline().fit(train)
    auc = None
    if test_rows and sizes[True]["classes"] == 2:
        auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(
            model.transform(test)
        )
    return AcceptanceModel(model, auc, train_rows, test_rows)


def score_waiting(model: PipelineModel, actions: DataFrame, decisions: DataFrame) -> DataFrame:
    """p_accept for each proposal still waiting (status GENERATED after decisions)."""
    waiting = decided_actions(actions, decisions).where(
        (F.col("status") == F.lit(GENERATED)) & is_proposal(F.col("sql"))
    )
    scored = model.transform(proposal_features(waiting))
    return scored.select("record_id", vector_to_array("probability")[1].alias("p_accept"))


def save_acceptance_model(fitted: AcceptanceModel, folder: str) -> None:
    """Save the model to ``folder``/model and its held-out figures, as one JSON row, to ``folder``/figures."""
    fitted.model.write().save(f"{folder}/model")
    figures = [(fitted.holdout_auc, fitted.holdout_rows, fitted.train_rows)]
    spark = SparkSession.active()
    spark.createDataFrame(figures, "holdout_auc double, holdout_rows long, train_rows long").write.json(f"{folder}/figures")


def load_acceptance_model(folder: str) -> PipelineModel:
    """A model saved by the acceptance job, for scoring new waiting proposals."""
    return PipelineModel.load(f"{folder}/model")
