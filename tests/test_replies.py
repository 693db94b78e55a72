"""Reading model replies, scores, requests and assembled action records; request context from the catalog tables."""

from __future__ import annotations

import math
import os
import re
from datetime import datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewarden.functions.prompts import COMMENT_PROMPT_TEMPLATE
from tablewarden.operators import governance

from .conftest import DATA_ROOT, data_dir

# Replies below are made up for these tests.
SCHEMA = (
    "request_id string, parent_request_id string, run_id string, table_name string, purpose string, "
    "state string, attachments array<string>, received_at timestamp"
)
T0 = datetime(2026, 5, 1, 12, 0, 0)


def _replies(spark):
    rows = [
        ("c1", None, "r1", "main.s.t1", "comment", "COMPLETED", ["first", None, "second", None], T0),
        ("c1", None, "r1", "main.s.t1", "comment", "COMPLETED", ["first", None, "second", None], T0),
        ("c2", None, "r1", "main.s.t2", "comment", "COMPLETED", [], T0),
        ("c3", None, "r1", "main.s.t3", "comment", None, None, T0),
        ("c4", None, "r1", "main.s.t4", "comment", "COMPLETED", [None], T0),
        ("c5", None, "r1", "main.s.t5", "comment", "FAILED", None, T0),
        ("s1", "c1", "r1", "main.s.t1", "score", "COMPLETED", [" 0.93 "], T0),
        ("s1b", "c1", "r1", "main.s.t1", "score", "COMPLETED", ["0.5"], datetime(2026, 5, 1, 12, 0, 9)),
        ("s2", "c2", "r1", "main.s.t2", "score", "COMPLETED", ["nan"], T0),
        ("s3", "c3", "r1", "main.s.t3", "score", "COMPLETED", ["Score: 0.9"], T0),
        ("s4", "c4", "r1", "main.s.t4", "score", "COMPLETED", ["93"], T0),
        ("s5", "c5", "r1", "main.s.t5", "score", "FAILED", None, T0),
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_read_responses(spark):
    got = {r.request_id: r for r in governance.read_responses(_replies(spark)).collect()}
    assert len(got) == 11
    assert (got["c1"].success, got["c1"].text, got["c1"].error, got["c1"].attachments) == (True, "second", None, 4)
    assert (got["c2"].success, got["c2"].error) == (False, "Unexpected length of attachements = 0")
    assert got["c3"].error == "Unexpected status = UNKNOWN" and got["c3"].attachments == 0
    assert (got["c4"].success, got["c4"].text) == (True, None)
    assert got["c5"].error == "Unexpected status = FAILED"


def test_read_scores_plain_numbers_only(spark):
    replies = _replies(spark)
    more = spark.createDataFrame(
        [
            (f"x{i}", "c1", "r1", "t", "score", "COMPLETED", [text], T0)
            for i, text in enumerate(["0.93", "-1.0", "+.5", "1e-1", "inf", "0.93f", "1_0", '"0.93"', "0.85 (valid)", ""])
        ],
        SCHEMA,
    )
    got = {r.text: r.score for r in governance.read_scores(replies.unionByName(more)).collect()}
    assert abs(got["0.93"] - 0.93) < 1e-6 and got["-1.0"] == -1.0 and got["+.5"] == 0.5
    assert abs(got["1e-1"] - 0.1) < 1e-6 and got["93"] == 93.0 and abs(got[" 0.93 "] - 0.93) < 1e-6
    for bad in ["nan", "inf", "0.93f", "1_0", '"0.93"', "0.85 (valid)", "", "Score: 0.9"]:
        assert got[bad] is None, bad


def test_assemble_pairs_latest_score_and_keeps_failures(spark):
    out = governance.assemble_actions(_replies(spark)).collect()
    by_table = {r.table_name: r for r in out}
    assert len(out) == 5
    assert abs(by_table["main.s.t1"].evaluation - 0.5) < 1e-6
    assert by_table["main.s.t2"].evaluation is None and by_table["main.s.t2"].govern_success is False
    assert by_table["main.s.t4"].evaluation == 93.0
    assert {r.status for r in out} == {"GENERATED"}
    assert len({r.record_id for r in out}) == 5 and all(r.timestamp for r in out)


def test_requests_carry_the_instruction(spark):
    inventory = spark.createDataFrame([("main.s.t1", "MANAGED"), ("main.s.o'q", "VIEW")], "table_name string, table_type string")
    reqs = governance.comment_requests(inventory, "run-9").collect()
    assert len({r.request_id for r in reqs}) == 2
    for r in reqs:
        assert r.prompt.count(r.table_name) == 2 and "SUFFICIENT" in r.prompt
        assert r.prompt.replace(r.table_name, "{table}") == COMMENT_PROMPT_TEMPLATE
    scores = {r.parent_request_id: r for r in governance.score_requests(_replies(spark)).collect()}
    assert '"second"' in scores["c1"].prompt and '"None"' in scores["c2"].prompt
    assert COMMENT_PROMPT_TEMPLATE.replace("{table}", "main.s.t1") in scores["c1"].prompt


def test_send_requests_calls_the_model_per_batch(spark):
    inventory = spark.createDataFrame([(f"main.s.t{i}", "MANAGED") for i in range(10)], "table_name string, table_type string")
    reqs = governance.comment_requests(inventory, "run-1")

    def ask(prompts):
        # A stand-in model made up for this test: answers SUFFICIENT to every prompt.
        return [("COMPLETED", ["SUFFICIENT"]) for _ in prompts]

    replies = governance.send_requests(reqs, ask, batch_rows=3)
    read = governance.read_responses(replies).collect()
    assert len(read) == 10 and {r.text for r in read} == {"SUFFICIENT"}


def _expected_context(tables: pd.DataFrame, columns: pd.DataFrame) -> list[tuple]:
    """(table, current comment, column text) per non-temporary table, built row by row."""
    texts: dict[tuple, list[str]] = {}
    for c in columns.itertuples(index=False):
        text = f"{c.column_name} {c.data_type}" + (f": {c.comment}" if c.comment is not None else "")
        texts.setdefault((c.full_name, c.ordinal), []).append(text)
    per_table: dict[str, list[tuple]] = {}
    for (name, ordinal), options in texts.items():
        per_table.setdefault(name, []).append((ordinal, min(options)))
    out = []
    for t in tables.itertuples(index=False):
        if t.is_temporary:
            continue
        listed = "\n".join(text for _, text in sorted(per_table.get(t.full_name, [])))
        out.append((t.full_name, t.comment, listed))
    return sorted(out, key=repr)


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), os.path.join(DATA_ROOT, "odd")])
def test_generation_requests_carry_each_table_context(spark, folder):
    tables = spark.read.parquet(f"{folder}/catalog_tables.parquet")
    columns = spark.read.parquet(f"{folder}/catalog_columns.parquet")
    reqs = governance.comment_generation_requests(tables, columns, "run-7").collect()
    expected = _expected_context(
        pd.read_parquet(f"{folder}/catalog_tables.parquet"), pd.read_parquet(f"{folder}/catalog_columns.parquet")
    )
    assert sorted(((r.table_name, r.current_comment, r.columns) for r in reqs), key=repr) == expected
    assert len({r.request_id for r in reqs}) == len({r.table_name for r in reqs})
    for r in reqs:
        assert r.prompt == COMMENT_PROMPT_TEMPLATE.replace("{table}", r.table_name)


def _read_reply(state, attachments):
    """(success, text, error) of one reply, as the governance run reads it."""
    if state == "COMPLETED" and attachments is not None and len(attachments) > 0:
        texts = [a for a in attachments if a is not None]
        return True, (texts[-1] if texts else None), None
    if state == "COMPLETED":
        return False, None, "Unexpected length of attachements = 0"
    return False, None, f"Unexpected status = {state if state is not None else 'UNKNOWN'}"


def _plain_number(text):
    if text is None or not re.match(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$", text, re.ASCII):
        return None
    return float(np.float32(float(text.strip())))


def _expected_actions(replies: pd.DataFrame) -> list[tuple]:
    rows = replies.assign(attachments=replies.attachments.map(lambda a: None if a is None else tuple(a)))
    rows = rows.drop_duplicates()
    best: dict[str, tuple] = {}
    for s in rows[(rows.purpose == "score") & rows.parent_request_id.notna()].itertuples(index=False):
        ok, text, _ = _read_reply(s.state, s.attachments)
        score = _plain_number(text) if ok else None
        key = (s.received_at, s.request_id, -math.inf if score is None else score)
        if s.parent_request_id not in best or key > best[s.parent_request_id][0]:
            best[s.parent_request_id] = (key, score)
    out = []
    for c in rows[rows.purpose == "comment"].itertuples(index=False):
        ok, text, error = _read_reply(c.state, c.attachments)
        score = best[c.request_id][1] if c.request_id in best else None
        out.append((c.run_id, c.table_name, ok, error, score, text, "GENERATED"))
    return out


def _key(row):
    return tuple("" if v is None else str(v) for v in row)


@pytest.mark.parametrize("folder", [data_dir("sf0.01"), os.path.join(DATA_ROOT, "odd")])
def test_assembled_actions_match_row_by_row_reading(spark, folder):
    run_time = datetime(2026, 7, 1, 12, 0, 0)
    replies = spark.read.parquet(f"{folder}/model_replies.parquet")
    got = governance.assemble_actions(replies, F.lit(run_time).cast("timestamp")).collect()
    expected = _expected_actions(pd.read_parquet(f"{folder}/model_replies.parquet"))
    assert len(got) == len(expected)
    assert len({r.record_id for r in got}) == len(got) and all(r.record_id for r in got)
    assert all(r.timestamp == run_time for r in got)
    cols = ["run_id", "table_name", "govern_success", "govern_error", "evaluation", "sql", "status"]
    got_rows = sorted((tuple(r[c] for c in cols) for r in got), key=_key)
    for g, e in zip(got_rows, sorted(expected, key=_key)):
        assert g[:4] == e[:4] and g[5:] == e[5:]
        assert (g[4] is None) == (e[4] is None)
        if g[4] is not None:
            assert g[4] == pytest.approx(e[4], rel=1e-6) or (math.isinf(g[4]) and g[4] == e[4])
