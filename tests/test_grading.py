"""Review-screen grades at their edges."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewarden.functions.grading import answer_kind, allowed_actions, score_grade, success_grade


def test_score_grade_edges(spark):
    values = [None, float("nan"), -1.0, -0.1, 0.0, 0.7, 0.70001, 1.0, 93.0]
    df = spark.createDataFrame([(v,) for v in values], "evaluation float")
    got = [r.g for r in df.select(score_grade(F.col("evaluation")).alias("g")).collect()]
    assert got == ["red", "red", "red", "red", "yellow", "yellow", "green", "green", "green"]


def test_success_grade_and_answer_kind(spark):
    df = spark.createDataFrame(
        [(True, "SUFFICIENT"), (False, None), (None, " SUFFICIENT\n"), (True, "sufficient"), (True, "COMMENT ON TABLE a IS 'x';")],
        "ok boolean, sql string",
    )
    got = [
        tuple(r)
        for r in df.select(
            success_grade(F.col("ok")), answer_kind(F.col("sql")), allowed_actions(F.col("sql"))
        ).collect()
    ]
    assert got == [
        ("green", "SUFFICIENT", "ARCHIVE"),
        ("red", "ERROR", "ARCHIVE"),
        ("red", "PROPOSAL", "ACCEPT,DECLINE"),
        ("green", "PROPOSAL", "ACCEPT,DECLINE"),
        ("green", "PROPOSAL", "ACCEPT,DECLINE"),
    ]
