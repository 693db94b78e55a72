"""Applying a review sets catalog comments before writing the decided action log."""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from tablewarden.sinks.action_log import append_actions, apply_review, read_action_log

from .test_review import ACTIONS, DECISIONS


def test_apply_review_comments_then_writes_state(spark, scratch_dir):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {name} (id INT) USING parquet LOCATION '{os.path.join(scratch_dir, name)}'")
    full = f"spark_catalog.default.{name}"
    # Records and decisions made up for this test.
    actions = spark.createDataFrame(
        [
            ("r1", "run", full, True, None, 0.9, f"COMMENT ON TABLE {full} IS 'Shop''s orders, one row each';", "GENERATED", datetime(2026, 1, 1)),
            ("r2", "run", full, True, None, 0.9, f"COMMENT ON TABLE {full} IS 'older';", "GENERATED", datetime(2025, 1, 1)),
            ("r3", "run", "main.s.gone", True, None, 0.9, "COMMENT ON TABLE main.s.gone IS 'x';", "GENERATED", datetime(2026, 1, 1)),
            ("r4", "run", "main.s.gone", True, None, 0.9, "SUFFICIENT", "GENERATED", datetime(2026, 1, 1)),
        ],
        ACTIONS,
    )
    decisions = spark.createDataFrame(
        [(k, f"r{k}", "ACCEPTED", datetime(2026, 2, 1), "ann") for k in (1, 3, 4)]
        + [(2, "r2", "ACCEPTED", datetime(2026, 1, 15), "ann")],
        DECISIONS,
    )
    catalog = spark.createDataFrame(
        [
            (full, "spark_catalog", "default", name, "MANAGED", False, None),
            ("main.s.gone", "main", "s", "gone", "MANAGED", False, None),  # listed, but not in the session's catalog
        ],
        "full_name string, catalog_name string, schema_name string, table_name string, table_type string, "
        "is_temporary boolean, comment string",
    )
    state = apply_review(actions, decisions, catalog, os.path.join(scratch_dir, "state"))
    assert spark.catalog.getTable(name).description == "Shop's orders, one row each"
    assert sorted((r.record_id, r.status) for r in state.collect()) == [
        ("r1", "ACCEPTED"),
        ("r2", "ACCEPTED"),
        ("r3", "GENERATED"),
        ("r4", "ACCEPTED"),
    ]
    assert read_action_log(spark, os.path.join(scratch_dir, "state")).count() == 4
    log = os.path.join(scratch_dir, "log")
    append_actions(actions.limit(3), log)
    append_actions(actions, log)  # adds the record that the log doesn't have yet
    append_actions(actions, log)
    assert sorted(r.record_id for r in read_action_log(spark, log).collect()) == ["r1", "r2", "r3", "r4"]
