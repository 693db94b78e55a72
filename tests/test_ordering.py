"""Slice-wise global positions and next-row lookups equal a one-task brute force."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tablewarden.operators.ordering import with_next, with_position


def _rows(n=500, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        g = rnd.choice(["a", "b", "c", None]) if i % 11 else "a"  # one hot group
        t = rnd.choice([None, rnd.randint(0, 40)])
        out.append((g, t, i))
    return out


def test_positions_match_sorted_order_with_nulls_and_ties(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "g string, t int, id int")
    order = [F.col("t").asc_nulls_last(), F.col("id").asc()]
    got = {r.id: r.pos for r in with_position(df, order, name="pos", start=1000, num_slices=7).collect()}
    expected = sorted(rows, key=lambda r: (r[1] is None, r[1] or 0, r[2]))
    assert got == {r[2]: 1000 + i for i, r in enumerate(expected)}


def test_positions_are_dense_when_keys_repeat(spark):
    df = spark.createDataFrame([(1,)] * 50 + [(2,)] * 30, "k int")
    got = sorted(r.pos for r in with_position(df, [F.col("k").asc()], name="pos", num_slices=5).collect())
    assert got == list(range(80))


def test_next_row_within_group(spark):
    rows = _rows(300)
    df = spark.createDataFrame(rows, "g string, t int, id int")
    out = with_next(df, ["g"], [F.col("t").asc_nulls_last(), F.col("id").asc()], ["id"], num_slices=4).collect()
    got = {r.id: r.next_id for r in out}
    expected = {}
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for members in groups.values():
        members.sort(key=lambda r: (r[1] is None, r[1] or 0, r[2]))
        for a, b in zip(members, members[1:] + [None]):
            expected[a[2]] = b[2] if b else None
    assert got == expected
