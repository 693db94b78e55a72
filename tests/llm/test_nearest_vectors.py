"""Nearest vectors against comparing everything with everything."""

from __future__ import annotations

import numpy as np
import pytest

from tablewarden.llm import nearest_vectors


def all_compared(rows, queries, count):
    """Neighbours of each query as (id, score), by plain inner products."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows], float)
    out = {}
    for i, v in queries:
        scores = (vectors * np.array(v, float)).sum(axis=1)
        order = [k for k in np.lexsort((ids, -scores)) if ids[k] != i][:count]
        out[i] = [(int(ids[k]), scores[k]) for k in order]
    return out


def found(result):
    out = {}
    for row in result.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(out[row.query_id])
    return out


@pytest.mark.parametrize("kind", ["even", "clustered", "long and short"])
def test_recall(spark, monkeypatch, kind):
    monkeypatch.setattr(nearest_vectors, "GROUP_BYTES", 50_000)  # cells are divided among tasks
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(4000, 24))
    if kind == "clustered":
        vectors = 0.3 * vectors + 2 * draw.normal(size=(8, 24))[np.minimum(draw.integers(0, 16, 4000), 7)]
    if kind == "long and short":
        vectors *= draw.exponential(size=(4000, 1))
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    got = found(nearest_vectors.find_nearest(table, table.where("vec_id % 10 = 0"), 15))
    true = all_compared(rows, rows[::10], 15)
    assert got.keys() == true.keys() and all(len(near) == 15 for near in got.values())
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in near}) / 15 for q, near in true.items()]) >= 0.93
    for q, near in got.items():
        scores = (np.array([rows[i][1] for i, _ in near]) * np.array(rows[q][1])).sum(axis=1)
        assert np.allclose([score for _, score in near], scores, rtol=1e-12, atol=1e-12)


def test_few_rows_give_all_and_odd_vectors_take_no_part(spark):
    """Equal vectors score the same and go by their key; shorter ones count as filled up with zeros."""
    good = [(i, [1.0, 2.0, 0.5]) for i in range(7)] + [(10, [-1.0, 0.0, 0.0]), (11, [3.0, 0.0, 0.0]), (12, [0.1, 0.2, 0.3])]
    odd = [(20, None), (21, [0.0, -0.0, 0.0]), (22, [1.0, None, 1.0]), (23, [float("nan"), 1.0, 1.0]), (24, [float("inf"), 1.0, 1.0]), (25, []), (None, [1.0, 1.0, 1.0])]
    table = spark.createDataFrame([*good, *good[:3], *odd, (13, [2.0])], "vec_id long, embedding array<double>")
    padded = [*good, (13, [2.0, 0.0, 0.0])]
    for count in (4, 50):
        got = found(nearest_vectors.find_nearest(table, table, count))
        assert got == {q: [(i, pytest.approx(score)) for i, score in near] for q, near in all_compared(padded, padded, count).items()}


def test_a_third_of_all_rows_are_copies(spark):
    draw = np.random.default_rng(5)
    rows = [(i, [0.6, 0.8, 0.0, 0.0] if i % 3 == 0 else draw.normal(size=4).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = found(nearest_vectors.find_nearest(table, table.where("vec_id % 300 = 0"), 5))
    true = all_compared(rows, rows[::300], 5)
    assert {q: [i for i, _ in near] for q, near in got.items()} == {q: [i for i, _ in near] for q, near in true.items()}


def test_no_vectors(spark):
    none = spark.createDataFrame([], "vec_id long, embedding array<float>")
    some = spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>")
    assert nearest_vectors.find_nearest(none, none, 5).count() == 0
    assert nearest_vectors.find_nearest(some, none, 5).count() == 0
    assert nearest_vectors.find_nearest(some, some, 5).count() == 0
