"""Auditing and undoing changes of table comments, against plain Python versions."""

from __future__ import annotations

import os
import random
import uuid
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablewarden.operators import review
from tablewarden.operators.catalog import live_listing
from tablewarden.sinks.action_log import read_action_log, restore_comments, retire_outdated

from .test_review import ACTIONS, DECISIONS

CHANGES = "change_id long, full_name string, changed_at timestamp, changed_by string, old_comment string, new_comment string"
T0 = datetime(2026, 3, 1)


def test_audit_of_one_busy_table(spark):
    """Most changes are of one table and few texts, with equal times on both sides; compared with all pairs."""
    draw = random.Random(2)
    tables, texts = ["m.s.busy"] * 8 + ["m.s.other", "M.S.Busy"], ["a", "A", "it''s", "a "]
    actions = []
    for i in range(150):
        table = draw.choice(tables)
        actions.append((f"r{draw.random()}", "run", table, True, None, 0.9, f"COMMENT ON TABLE {table} IS '{draw.choice(texts)}'", "ACCEPTED", T0 + timedelta(hours=draw.randrange(60))))
    changes = [(i, draw.choice(tables), T0 + timedelta(hours=draw.randrange(80)), None, None, draw.choice([*(t.replace("''", "'") for t in texts), None])) for i in range(400)]

    expected, used = {}, set()
    for i, table, at, _, _, new in changes:
        fitting = [(a[8], a[0]) for a in actions if a[2].lower() == table.lower() and a[6].split(" IS ")[1][1:-1].replace("''", "'") == new and a[8] <= at]
        record = max(fitting)[1] if fitting else None
        expected[i] = (record, "GOVERNED" if record else "OUTSIDE")
        used.add(record)
    got = review.comment_audit(spark.createDataFrame(changes, CHANGES), spark.createDataFrame(actions, ACTIONS), spark.createDataFrame([], DECISIONS)).collect()
    assert {r.change_id: (r.record_id, r.finding) for r in got if r.change_id is not None} == expected
    assert {r.record_id for r in got if r.finding == "NOT_RECORDED"} == {a[0] for a in actions} - used
    assert len(got) == len(changes) + len({a[0] for a in actions} - used)


def test_restored_comments_are_exact_and_stay(spark, scratch_dir):
    """Quotes, backslashes, variables and line breaks come back as they were; afterwards nothing is left to restore."""
    database = f"restored_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch_dir, database)}'")
    before = {"a": "C:\\data\\new 'x' \"y\" ${spark.app.name}\n%\\_", "b": None, "c": "kept"}
    for name in before:
        spark.sql(f"CREATE TABLE {database}.{name} (id INT) USING parquet COMMENT 'now'")
    full = {name: f"spark_catalog.{database}.{name}" for name in before}
    late = T0 + timedelta(days=9)
    changes = spark.createDataFrame(
        [
            (5, full["a"].upper(), late, "x", before["a"], "now"),
            (3, full["a"], T0, "x", "older", before["a"]),
            (2, full["a"], T0, "x", None, "older"),  # the same time: the greater id counts
            (6, full["b"], late, "x", None, "between"),  # before its first change the table had no comment
            (7, full["b"], late + timedelta(1), "x", "between", "now"),
        ],
        CHANGES,
    )
    at = F.lit(T0 + timedelta(days=1))
    restored = restore_comments(live_listing(spark, f"spark_catalog.{database}")[0], changes, at).collect()
    assert {r.full_name: (r.restored_comment, r.later_changes, r.error) for r in restored} == {full["a"]: (before["a"], 1, None), full["b"]: (None, 2, None)}
    tables = live_listing(spark, f"spark_catalog.{database}")[0]
    comments = {r.table_name: r.comment for r in tables.where("not is_temporary").collect()}
    assert (comments["a"], comments["b"] or None, comments["c"]) == (before["a"], None, "now")
    assert restore_comments(tables, changes, at).count() == 0


def test_outdated_records_are_marked_once(spark, scratch_dir):
    def record(name, table, sql, hours, status="GENERATED"):
        return (name, "run", table, True, None, 0.9, sql, status, T0 + timedelta(hours=hours))

    actions = spark.createDataFrame(
        [record("r1", "m.s.a", "x", 1), record("r2", "M.S.A", "y", 2), record("r3", "m.s.a", "z", 2, "ACCEPTED"), record("r4", "m.s.a", None, 3), record("r5", None, "x", 0), record("r6", "m.s.b", "x", 0)],
        ACTIONS,
    )
    none = spark.createDataFrame([], DECISIONS)
    marked = retire_outdated(actions, none, os.path.join(scratch_dir, "state")).collect()
    assert {(r.record_id, r.newer_answers, r.newest_record_id) for r in marked} == {("r1", 2, "r3"), ("r2", 1, "r3")}
    state = read_action_log(spark, os.path.join(scratch_dir, "state"))
    assert sorted((r.record_id, r.status) for r in state.collect()) == [
        ("r1", "OUTDATED"), ("r2", "OUTDATED"), ("r3", "ACCEPTED"), ("r4", "GENERATED"), ("r5", "GENERATED"), ("r6", "GENERATED"),
    ]
    assert retire_outdated(state, none, os.path.join(scratch_dir, "next")).count() == 0
