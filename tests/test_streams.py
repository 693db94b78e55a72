"""Streaming jobs over several micro-batches equal their batch versions; restarts add nothing."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewarden.operators import governance, report, review
from tablewarden.streaming import decisions, replies, status

from .conftest import data_dir


def _split(spark, name, folder, parts, order):
    """Write a table as ``parts`` files in ``order`` so a file stream sees several batches."""
    df = spark.read.parquet(f"{data_dir('sf0.01')}/{name}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"part{i:03d}"))
    return df.schema


def _stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


def _same(a, b):
    x = sorted(map(tuple, a.collect()), key=repr)
    y = sorted(map(tuple, b.collect()), key=repr)
    return x == y


def test_status_counts_over_batches_and_restart(spark, scratch_dir):
    src = os.path.join(scratch_dir, "actions")
    schema = _split(spark, "govern_actions", src, 5, [F.col("record_id")])
    target = status.StatusCounts.under(os.path.join(scratch_dir, "status"))
    status.start_status_counts(spark, _stream(spark, src, schema), target).awaitTermination()
    status.start_status_counts(spark, _stream(spark, src, schema), target).awaitTermination()
    expected = report.status_counts(spark.read.parquet(f"{data_dir('sf0.01')}/govern_actions.parquet"))
    assert _same(status.current_status_counts(spark, target), expected)


def test_decisions_out_of_order_equal_batch_apply(spark, scratch_dir):
    src = os.path.join(scratch_dir, "decisions")
    schema = _split(spark, "review_decisions", src, 6, [F.col("decided_at").desc(), F.col("decision_id")])
    target = decisions.StatusTable.under(os.path.join(scratch_dir, "status_table"))
    decisions.start_decision_upserts(spark, _stream(spark, src, schema), target).awaitTermination()
    decisions.start_decision_upserts(spark, _stream(spark, src, schema), target).awaitTermination()
    actions = spark.read.parquet(f"{data_dir('sf0.01')}/govern_actions.parquet")
    all_decisions = spark.read.parquet(f"{data_dir('sf0.01')}/review_decisions.parquet")
    assert _same(decisions.status_table(spark, actions, target), review.apply_decisions(actions, all_decisions))


RECORD = ["record_id", "run_id", "table_name", "govern_success", "govern_error", "evaluation", "sql", "status"]


def test_replies_over_batches_emit_each_request_once(spark, scratch_dir):
    """Files go backwards in time, so every score comes before its answer."""
    src = os.path.join(scratch_dir, "replies")
    schema = _split(spark, "model_replies", src, 8, [F.col("received_at").desc(), F.col("request_id")])
    target = replies.ReplyPairing.under(os.path.join(scratch_dir, "pairing"))
    replies.start_reply_pairing(spark, _stream(spark, src, schema), target).awaitTermination()
    replies.start_reply_pairing(spark, _stream(spark, src, schema), target).awaitTermination()
    log = replies.action_log(spark, target)
    batch = governance.assemble_actions(spark.read.parquet(f"{data_dir('sf0.01')}/model_replies.parquet"))
    assert log.count() == log.select("record_id").distinct().count()
    assert _same(log.select(RECORD), batch.select(RECORD))


def test_late_second_and_repeated_scores_reach_their_records(spark, scratch_dir):
    """The replies are made up for this test; each inner list is one delivery, with a restart after each."""
    schema = (
        "request_id string, parent_request_id string, run_id string, table_name string, purpose string, "
        "state string, attachments array<string>, received_at timestamp"
    )

    def reply(name, parent, text, hours):
        purpose = "score" if parent else "comment"
        return (name, parent, "run", "a.b.c", purpose, "COMPLETED", [text], datetime(2026, 3, 1) + timedelta(hours=hours))

    deliveries = [
        [reply("late", None, "SUFFICIENT", 0), reply("twice", None, "SUFFICIENT", 0), reply("s1", "twice", "0.9", 1)],
        [reply("s3", "late", "0.8", 48), reply("s2", "twice", "0.2", 50), reply("late", None, "SUFFICIENT", 0)],
        [reply("s1", "twice", "0.9", 1), reply("unscored", None, "SUFFICIENT", 2), reply("s4", "unknown", "0.5", 2)],
    ]
    src = os.path.join(scratch_dir, "replies")
    target = replies.ReplyPairing.under(os.path.join(scratch_dir, "pairing"))
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(src, f"part{i}"))
        replies.start_reply_pairing(spark, _stream(spark, src, schema), target).awaitTermination()
    log = replies.action_log(spark, target)
    assert sorted(r.evaluation or 0 for r in log.collect()) == pytest.approx([0, 0.2, 0.8])
    everything = spark.createDataFrame([row for rows in deliveries for row in rows], schema)
    assert _same(log.select(RECORD), governance.assemble_actions(everything).select(RECORD))


def test_decisions_compaction_keeps_the_same_state(spark, scratch_dir):
    src = os.path.join(scratch_dir, "decisions")
    schema = _split(spark, "review_decisions", src, 4, [F.col("decision_id")])
    target = decisions.StatusTable.under(os.path.join(scratch_dir, "status_table"))
    decisions.start_decision_upserts(spark, _stream(spark, src, schema), target).awaitTermination()
    actions = spark.read.parquet(f"{data_dir('sf0.01')}/govern_actions.parquet")
    before = decisions.status_table(spark, actions, target)
    expected = sorted(map(tuple, before.collect()), key=repr)
    decisions.compact(spark, target)
    assert sorted(map(tuple, decisions.status_table(spark, actions, target).collect()), key=repr) == expected
    more = os.path.join(scratch_dir, "decisions", "part999")
    spark.read.parquet(f"{data_dir('sf0.01')}/review_decisions.parquet").limit(50).write.parquet(more)
    decisions.start_decision_upserts(spark, _stream(spark, src, schema), target).awaitTermination()
    all_decisions = spark.read.parquet(f"{data_dir('sf0.01')}/review_decisions.parquet")
    twice = all_decisions.unionByName(all_decisions.limit(50))
    assert _same(decisions.status_table(spark, actions, target), review.apply_decisions(actions, twice))
