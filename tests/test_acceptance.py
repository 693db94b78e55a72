"""The acceptance model: probabilities in [0, 1] for waiting proposals, held-out AUC, same scores on rerun."""

from __future__ import annotations

import os

from tablewarden.operators import acceptance

from .conftest import data_dir


def test_acceptance_model_scores_waiting_proposals(spark, scratch_dir):
    folder = data_dir("sf0.01")
    actions = spark.read.parquet(f"{folder}/govern_actions.parquet")
    decisions = spark.read.parquet(f"{folder}/review_decisions.parquet")
    fitted = acceptance.fit_acceptance_model(actions, decisions, seed=3)
    assert fitted.holdout_auc is not None and 0.0 <= fitted.holdout_auc <= 1.0
    assert fitted.holdout_rows > 0 and fitted.train_rows > fitted.holdout_rows
    scores = {r.record_id: r.p_accept for r in acceptance.score_waiting(fitted.model, actions, decisions).collect()}
    assert scores and all(0.0 <= p <= 1.0 for p in scores.values())

    again = acceptance.fit_acceptance_model(actions, decisions, seed=3)
    rescored = {r.record_id: r.p_accept for r in acceptance.score_waiting(again.model, actions, decisions).collect()}
    assert rescored == scores
    assert again.holdout_auc == fitted.holdout_auc

    path = os.path.join(scratch_dir, "model")
    acceptance.save_acceptance_model(fitted, path)
    assert spark.read.json(f"{path}/figures").first().holdout_auc == fitted.holdout_auc
    loaded = acceptance.load_acceptance_model(path)
    reloaded = {r.record_id: r.p_accept for r in acceptance.score_waiting(loaded, actions, decisions).collect()}
    assert max(abs(reloaded[k] - scores[k]) for k in scores) < 1e-9
