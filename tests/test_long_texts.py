"""Patterns over very long invented texts, and quotes in odd places."""

from __future__ import annotations

from pyspark.sql import functions as F

from tablewarden.operators.review import COMMENT_STATEMENT
from tablewarden.sources.csv_text import field_count


def test_comment_with_many_doubled_quotes(spark):
    sql = "COMMENT ON TABLE a.b.c IS '" + "it''s " * 20_000 + "';"
    text = spark.createDataFrame([(sql,), (sql[:-2],)], "sql string")
    found = text.select(F.regexp_extract("sql", COMMENT_STATEMENT, 2).alias("comment")).collect()
    assert [row.comment for row in found] == ["it''s " * 20_000, ""]


def test_field_count_of_odd_lines(spark):
    lines = {'1,Jo"hn,Smi"th': 3, '1,"a,b",c': 3, '"' + 'x""y,' * 20_000 + '",2': 2, '"open, to the end': 1, ",,": 3}
    got = spark.createDataFrame([(line,) for line in lines], "line string").select("line", field_count(F.col("line"))).collect()
    assert {row[0]: row[1] for row in got} == lines
