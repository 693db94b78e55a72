"""Re-governing plan: rounds, latest outcome and next step per table, checked against plain pandas."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from tablewarden.operators import rounds

from .conftest import DATA_ROOT, data_dir
from .test_replies import _plain_number, _read_reply

ACTIONS = (
    "record_id string, run_id string, table_name string, govern_success boolean, govern_error string, "
    "evaluation float, sql string, status string, timestamp timestamp"
)
REPLIES = (
    "request_id string, parent_request_id string, run_id string, table_name string, purpose string, "
    "state string, attachments array<string>, received_at timestamp"
)
T0 = datetime(2026, 3, 1, 8, 0, 0)


def _brute_force(actions: pd.DataFrame, replies: pd.DataFrame, max_rounds: int) -> dict:
    """Per table: (rounds, last_governed, last_evaluation, decision), computed row by row."""
    replies = replies.drop_duplicates("request_id").sort_values(["received_at", "request_id"])
    scores = {}
    for row in replies[(replies.purpose == "score") & replies.parent_request_id.notna()].itertuples(index=False):
        success, text, _ = _read_reply(row.state, row.attachments)
        scores[row.parent_request_id] = _plain_number(text) if success else None
    answers = [
        (row.table_name, row.run_id, row.received_at, row.request_id, _read_reply(row.state, row.attachments)[0], scores.get(row.request_id))
        for row in replies[replies.purpose == "comment"].itertuples(index=False)
    ]
    columns = ["table_name", "run_id", "timestamp", "record_id", "govern_success", "evaluation"]
    history = pd.DataFrame([*actions[columns].itertuples(index=False, name=None), *answers], columns=columns, dtype=object)
    history = history[history.table_name.notna()]
    runs = history[["table_name", "run_id"]].dropna().drop_duplicates()
    run_count = runs.groupby("table_name").size()
    out = {}
    for name, rows in history.groupby("table_name"):
        best = None
        for row in rows.itertuples(index=False):
            ev = row.evaluation
            usable = ev is not None and not (isinstance(ev, float) and math.isnan(ev))
            passed = bool(row.govern_success) and usable and np.float32(ev) > np.float32(0.7)
            key = (row.timestamp, row.record_id, passed)
            if best is None or key > best[0]:
                best = (key, ev)
        (ts, _, passed), ev = best
        n = int(run_count.get(name, 0))
        decision = "PASSED" if passed else ("GAVE_UP" if n >= max_rounds else "RETRY")
        out[name] = (n, pd.Timestamp(ts), ev, decision)
    return out


def _same_evaluation(a, b) -> bool:
    a_missing = a is None or (isinstance(a, float) and math.isnan(a))
    b_missing = b is None or (isinstance(b, float) and math.isnan(b))
    return a_missing == b_missing and (a_missing or abs(float(a) - float(b)) < 1e-6)


def _check(plan_rows, expected: dict) -> None:
    got = {r.table_name: r for r in plan_rows}
    assert got.keys() == expected.keys()
    for name, (n, ts, ev, decision) in expected.items():
        row = got[name]
        assert (row.rounds, row.decision) == (n, decision), name
        assert pd.Timestamp(row.last_governed).tz_localize(None) == ts.tz_localize(None), name
        assert _same_evaluation(row.last_evaluation, ev), name
        if decision == "RETRY":
            assert row.next_request_id and name in row.next_prompt and "SUFFICIENT" in row.next_prompt
        else:
            assert row.next_request_id is None and row.next_prompt is None
    retry_ids = [r.next_request_id for r in plan_rows if r.next_request_id is not None]
    assert len(retry_ids) == len(set(retry_ids))


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), os.path.join(DATA_ROOT, "odd")])
def test_plan_matches_brute_force(spark, folder):
    actions = spark.read.parquet(f"{folder}/govern_actions.parquet")
    replies = spark.read.parquet(f"{folder}/model_replies.parquet")
    expected = _brute_force(
        pd.read_parquet(f"{folder}/govern_actions.parquet"), pd.read_parquet(f"{folder}/model_replies.parquet"), 3
    )
    _check(rounds.regovern_plan(actions, replies, max_rounds=3).collect(), expected)


def test_plan_on_hand_made_rounds(spark):
    # Table names, runs and scores below are made up for this test.
    def at(minutes):
        return T0 + timedelta(minutes=minutes)

    actions = spark.createDataFrame(
        [
            ("a1", "run1", "main.s.passes_later", True, None, 0.4, "x", "GENERATED", at(0)),
            ("a2", "run2", "main.s.passes_later", True, None, 0.9, "SUFFICIENT", "GENERATED", at(60)),
            ("b1", "run1", "main.s.edge", True, None, 0.7, "x", "GENERATED", at(0)),
            ("c1", "run1", "main.s.gives_up", False, "Unexpected status = FAILED", None, None, "GENERATED", at(0)),
            ("c2", "run2", "main.s.gives_up", True, None, float("nan"), "x", "GENERATED", at(60)),
            ("c3", "run3", "main.s.gives_up", True, None, -1.0, "x", "GENERATED", at(120)),
            ("d1", "run1", "main.s.high_but_failed", False, "no answer", 0.95, None, "GENERATED", at(0)),
            ("e1", None, "main.s.no_run", True, None, None, "x", "GENERATED", at(0)),
            ("f1", "run1", None, True, None, 0.9, "x", "GENERATED", at(0)),
        ],
        ACTIONS,
    )
    replies = spark.createDataFrame(
        [
            # A newer run whose answer is not logged yet counts as a round, and its outcome decides.
            ("q1", None, "run2", "main.s.edge", "comment", "COMPLETED", ["SUFFICIENT"], at(70)),
            ("q2", "q1", "run2", "main.s.edge", "score", "COMPLETED", ["0.9"], at(71)),
            ("q3", None, "run4", "main.s.only_replied", "comment", "COMPLETED", ["x"], at(70)),
        ],
        REPLIES,
    )
    got = {r.table_name: r for r in rounds.regovern_plan(actions, replies, max_rounds=3).collect()}
    assert set(got) == {"main.s.passes_later", "main.s.edge", "main.s.gives_up", "main.s.high_but_failed", "main.s.no_run", "main.s.only_replied"}
    assert (got["main.s.passes_later"].rounds, got["main.s.passes_later"].decision) == (2, "PASSED")
    assert (got["main.s.edge"].rounds, got["main.s.edge"].decision) == (2, "PASSED")
    # 0.7 is the top of the yellow band: not sufficient yet.
    logged = {r.table_name: r for r in rounds.regovern_plan(actions, replies.limit(0), max_rounds=3).collect()}
    assert (logged["main.s.edge"].rounds, logged["main.s.edge"].decision) == (1, "RETRY")
    assert (got["main.s.only_replied"].rounds, got["main.s.only_replied"].decision) == (1, "RETRY")
    assert (got["main.s.gives_up"].rounds, got["main.s.gives_up"].decision) == (3, "GAVE_UP")
    assert got["main.s.gives_up"].last_evaluation == -1.0
    assert got["main.s.high_but_failed"].decision == "RETRY"
    assert (got["main.s.no_run"].rounds, got["main.s.no_run"].decision) == (0, "RETRY")


def test_tables_are_asked_until_they_pass(spark, scratch_dir):
    """A made-up model answers one table well only the second time and the other never."""
    actions = spark.createDataFrame(
        [(name, "run0", f"main.s.{name}", False, "no answer", None, None, "GENERATED", T0) for name in ("better", "hopeless")], ACTIONS
    )
    asked_before = os.path.join(scratch_dir, "asked")

    def ask(prompts):
        answers = []
        for prompt in prompts:
            if "Return ONLY the number." in prompt:
                answers.append(("COMPLETED", ["0.9" if "second try" in prompt else "0.1"]))
            elif "main.s.better" in prompt and os.path.exists(asked_before):
                answers.append(("COMPLETED", ["second try"]))
            else:
                if "main.s.better" in prompt:
                    open(asked_before, "w").close()
                answers.append(("COMPLETED", ["first try"]))
        return answers

    plan = rounds.regovern(actions, spark.createDataFrame([], REPLIES), ask, "again", max_rounds=4)
    assert {(r.table_name, r.rounds, r.decision) for r in plan.collect()} == {
        ("main.s.better", 3, "PASSED"),
        ("main.s.hopeless", 4, "GAVE_UP"),
    }
