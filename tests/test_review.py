"""Decisions, proposals and comment history on hand-made action records."""

from __future__ import annotations

from datetime import datetime, timedelta

from tablewarden.operators import review

ACTIONS = (
    "record_id string, run_id string, table_name string, govern_success boolean, govern_error string, "
    "evaluation float, sql string, status string, timestamp timestamp"
)
DECISIONS = "decision_id long, record_id string, decision string, decided_at timestamp, reviewer string"
T0 = datetime(2026, 6, 1, 9, 0, 0)


def _t(minutes):
    return T0 + timedelta(minutes=minutes)


def _actions(spark):
    # Proposals below are made up for these tests, including malformed ones.
    rows = [
        ("r1", "run", "main.s.a", True, None, 0.9, "COMMENT ON TABLE main.s.a IS 'Orders of the shop';", "GENERATED", _t(0)),
        ("r2", "run", "main.s.a", True, None, 0.8, "comment on  table MAIN.S.A is 'It''s the shop'", "GENERATED", _t(1)),
        ("r3", "run", "main.s.b", True, None, 0.5, "COMMENT ON TABLE main.s.other IS 'x y z';", "GENERATED", _t(2)),
        ("r4", "run", "main.s.b", True, None, 0.5, "```sql\nCOMMENT ON TABLE main.s.b IS 'x';\n```", "GENERATED", _t(3)),
        ("r5", "run", "main.s.b", True, None, 0.5, "COMMENT ON TABLE main.s.b IS 'a\\b';", "GENERATED", _t(4)),
        ("r6", "run", "main.s.b", True, None, 0.5, "SUFFICIENT", "GENERATED", _t(5)),
        ("r7", "run", "main.s.b", True, None, 0.5, "COMMENT ON TABLE main.s.b IS 'x'; DROP TABLE main.s.b;", "GENERATED", _t(6)),
        ("r8", "run", "main.s.b", True, None, 0.5, "COMMENT ON TABLE main.s.b IS 'unbalanced;", "GENERATED", _t(7)),
        ("r9", "run", "main.s.c", False, "Unexpected status = FAILED", None, None, "generated", _t(8)),
    ]
    return spark.createDataFrame(rows, ACTIONS)


def _decisions(spark):
    rows = [
        (1, "r1", "ACCEPTED", _t(10), "ann"),
        (2, "r2", " accepted ", _t(11), "bob"),
        (3, "r3", "ACCEPTED", _t(12), None),
        (4, "r4", "ACCEPTED", _t(12), None),
        (5, "r5", "ACCEPTED", _t(12), None),
        (6, "r6", "ACCEPTED", _t(12), None),
        (7, "r7", "ACCEPTED", _t(12), None),
        (8, "r8", "ACCEPTED", _t(12), None),
        (9, "r9", "DECLINED", _t(20), "ann"),
        (10, "r9", "ARCHIVED", _t(20), "bob"),
        (11, "r9", None, _t(30), "bob"),
        (12, "r9", "maybe", _t(31), "bob"),
        (13, "nope", "ACCEPTED", _t(40), "bob"),
        (14, "r1", "DECLINED", _t(5), "ann"),
    ]
    return spark.createDataFrame(rows, DECISIONS)


def test_last_decision_wins_ties_by_decision_id(spark):
    got = {r.record_id: r for r in review.apply_decisions(_actions(spark), _decisions(spark)).collect()}
    assert len(got) == 9
    assert (got["r1"].status, got["r1"].decision_count) == ("ACCEPTED", 2)
    assert (got["r9"].status, got["r9"].previous_status, got["r9"].decision_count) == ("ARCHIVED", "generated", 2)
    assert got["r2"].status == "ACCEPTED"


def test_comment_plan_reasons(spark):
    got = {r.record_id: (r.verdict, r.reason, r.comment_text) for r in review.comment_plan(_actions(spark), _decisions(spark)).collect()}
    assert got["r1"] == ("planned", None, "Orders of the shop")
    assert got["r2"] == ("planned", None, "It's the shop")
    assert got["r3"][1] == "OTHER_TABLE"
    assert got["r4"][1] == "BAD_FORM"
    assert got["r5"][1] == "BACKSLASH"
    assert got["r6"][1] == "NO_SQL"
    assert got["r7"][1] == "BAD_FORM"
    assert got["r8"][1] == "BAD_FORM"
    assert "r9" not in got


def test_comment_changes_and_history(spark):
    catalog = spark.createDataFrame(
        [("main.s.a", "main", "s", "a", "MANAGED", False, "old"), ("main.s.b", "main", "s", "b", "MANAGED", False, None)],
        "full_name string, catalog_name string, schema_name string, table_name string, table_type string, "
        "is_temporary boolean, comment string",
    )
    changes = review.comment_changes(_actions(spark), _decisions(spark), catalog).collect()
    assert [(r.full_name, r.old_comment, r.new_comment, r.record_id) for r in changes] == [
        ("main.s.a", "old", "It's the shop", "r2")
    ]
    history = sorted(review.comment_history(_actions(spark), _decisions(spark), catalog).collect(), key=lambda r: r.valid_from)
    assert [(r.record_id, r.valid_to) for r in history] == [("r1", _t(11)), ("r2", None)]


def test_decision_conflicts(spark):
    got = {r.record_id: r for r in review.decision_conflicts(_decisions(spark), _actions(spark)).collect()}
    assert set(got) == {"r1", "r9"}
    assert got["r9"].decision_values == ["ARCHIVED", "DECLINED"]
    assert (got["r9"].final_decision, got["r9"].same_second, got["r9"].decisions) == ("ARCHIVED", True, 2)
    assert (got["r1"].final_decision, got["r1"].same_second) == ("ACCEPTED", False)


def test_orphan_decisions_and_queue(spark):
    assert [r.decision_id for r in review.orphan_decisions(_decisions(spark), _actions(spark)).collect()] == [13]
    queue = review.review_queue(_actions(spark)).collect()
    assert [r.record_id for r in sorted(queue, key=lambda r: r.position)] == [f"r{i}" for i in range(8, 0, -1)]


def test_review_turnaround_hours(spark):
    got = {r.day: r for r in review.review_turnaround(_actions(spark), _decisions(spark)).collect()}
    day = datetime(2026, 6, 1)
    assert got[day].records == 9
    assert 0 < got[day].p50_hours < 1 and got[day].p90_hours <= 0.5
