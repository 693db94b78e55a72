"""Shared fixtures: a local Spark session, the test data folders and result comparison."""

from __future__ import annotations

import math
import os
import tempfile
from decimal import Decimal

import pandas as pd
import pytest

from tablewarden.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]


def data_dir(scale: str = "sf0.01") -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tablewarden-tests-")
    session = build_session(
        app_name="tablewarden-tests",
        master="local[4]",
        shuffle_partitions=8,
        extra={
            "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
            "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
            "spark.driver.memory": "4g",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="tablewarden-case-")


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            view = name[: -len(".parquet")]
            con.execute(f"create view {view} as select * from read_parquet('{os.path.join(folder, name)}')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, float):
        return round(v, 5)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        items = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm_value(x) for x in items)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def normalized_rows(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).where(pd.notnull(pdf), None).itertuples(index=False):
        rows.append(tuple(_norm_value(x) for x in rec))
    return sorted(rows, key=repr)


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = normalized_rows(got), normalized_rows(expected)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs expected {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"first differing row:\n spark    {x}\n expected {y}"
