"""Property tests: Spark expressions agree with plain Python on many generated strings."""

from __future__ import annotations

import re
import warnings

import numpy as np

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewarden.functions.text import plain_number
from tablewarden.operators.catalog import MIN_DISTINCT_WORDS, VAGUE_COMMENTS, comment_state
from tablewarden.operators.review import COMMENT_STATEMENT

WS = " \t\n\r\f"
SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

number_like = st.one_of(
    st.from_regex(r"\A[ \t]*[+-]?([0-9]{1,6}(\.[0-9]{0,4})?|\.[0-9]{1,4})([eE][+-]?[0-9]{1,2})?[ \t]*\Z"),
    st.sampled_from(["nan", "inf", "-inf", "0.93f", "1_0", '"0.93"', "Score: 0.9", "0.85 (valid)", "", " ", ".", "+", "1e", "--1"]),
    st.text(alphabet="0123456789.eE+- abc_", max_size=8),
)


def _py_plain(text: str):
    if re.fullmatch(r"[ \t\n\r\f\v]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t\n\r\f\v]*", text):
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")
            return float(np.float32(float(text)))
    return None


@SETTINGS
@given(st.lists(number_like, min_size=20, max_size=60))
def test_plain_number_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", plain_number(F.col("t")).alias("v")).collect()}
    for i, t in enumerate(texts):
        expected = _py_plain(t)
        if expected is None or expected in (float("inf"), float("-inf")):
            assert got[i] is None or got[i] == expected, (t, got[i])
        else:
            assert got[i] == expected, (t, got[i], expected)


words = st.sampled_from(["data", "Data", "orders", "ORDERS", "per", "day", "table", "tmp", "TODO", "x", "注文", "façade"])
comments = st.one_of(
    st.none(),
    st.sampled_from(["", "   ", "\t\n", "Table.", " generated table ", "TODO", "table for storing data"]),
    st.lists(words, max_size=6).map(lambda ws: " ".join(ws)),
    st.builds(lambda a, ws, b: a + "  ".join(ws) + b, st.sampled_from(["", " ", "\n"]), st.lists(words, max_size=5), st.sampled_from(["", " ", "\t"])),
)


def _py_state(comment):
    if comment is None:
        return "MISSING"
    trimmed = comment.strip(WS)
    if trimmed == "":
        return "EMPTY"
    distinct = {w.lower() for w in re.split(r"[ \t\n\r\f]+", trimmed)}
    if trimmed.lower() in VAGUE_COMMENTS or len(distinct) < MIN_DISTINCT_WORDS:
        return "VAGUE"
    return "CANDIDATE"


@SETTINGS
@given(st.lists(comments, min_size=20, max_size=60))
def test_comment_state_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, c string")
    got = {r.i: r.s for r in df.select("i", comment_state(F.col("c")).alias("s")).collect()}
    assert [got[i] for i in range(len(texts))] == [_py_state(t) for t in texts]


names = st.sampled_from(["main.s.t", "MAIN.S.T", "main.s.other", "a.b", "x"])
literals = st.text(alphabet="ab ',;\\\n", max_size=10)
statements = st.one_of(
    st.builds(
        lambda pre, kw, name, lit, semi, post: f"{pre}{kw} {name} IS '{lit}'{semi}{post}",
        st.sampled_from(["", " ", "\n"]),
        st.sampled_from(["COMMENT ON TABLE", "comment on table", "Comment  On\tTable", "ALTER TABLE", "COMMENT ON VIEW"]),
        names,
        literals,
        st.sampled_from(["", ";", " ;", ";;", "; DROP TABLE x;"]),
        st.sampled_from(["", " ", "\n", "\n```"]),
    ),
    st.text(max_size=20),
)


def _py_statement(sql: str):
    m = re.fullmatch(
        r"[ \t\n\r\f]*COMMENT[ \t\n\r\f]+ON[ \t\n\r\f]+TABLE[ \t\n\r\f]+([^ \t\n\r\f'\"]+)[ \t\n\r\f]+IS[ \t\n\r\f]*"
        r"'((?:[^']|'')*)'[ \t\n\r\f]*;?[ \t\n\r\f]*",
        sql,
        flags=re.IGNORECASE,
    )
    return (m.group(1), m.group(2)) if m else None


@SETTINGS
@given(st.lists(statements, min_size=20, max_size=60))
def test_comment_statement_pattern_matches_python(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, s string")
    rows = df.select(
        "i",
        F.col("s").rlike(COMMENT_STATEMENT).alias("ok"),
        F.regexp_extract("s", COMMENT_STATEMENT, 1).alias("name"),
        F.regexp_extract("s", COMMENT_STATEMENT, 2).alias("lit"),
    ).collect()
    for r in rows:
        expected = _py_statement(texts[r.i])
        assert r.ok == (expected is not None), texts[r.i]
        if expected:
            assert (r.name, r.lit) == expected, texts[r.i]
