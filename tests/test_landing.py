"""Landing-file checks against a brute-force reading of the same lines with Python's csv module."""

from __future__ import annotations

import csv
from datetime import datetime
from decimal import Decimal, InvalidOperation

import pandas as pd
import pytest

from tablewarden.operators import landing
from tablewarden.plans import landing as landing_jobs
from tablewarden.schemas import ENTITY_SCHEMAS, column_names

from .conftest import data_dir

DECLARED = {e: column_names(s) for e, s in ENTITY_SCHEMAS.items()}
TYPES = {e: [f.dataType.simpleString() for f in s.fields] for e, s in ENTITY_SCHEMAS.items()}


def _split(line: str) -> list[str]:
    return next(csv.reader([line], quotechar='"', doublequote=True))


def _converts(text: str, dtype: str) -> bool:
    if dtype == "bigint":
        try:
            v = int(text.strip())
        except ValueError:
            return False
        return -(2**63) <= v < 2**63
    if dtype == "timestamp":
        try:
            datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return True
        except ValueError:
            return False
    if dtype.startswith("decimal"):
        try:
            d = Decimal(text.strip())
        except InvalidOperation:
            return False
        return d.is_finite() and abs(d.quantize(Decimal("0.01"))) < Decimal("100000000")
    return True


def _lines(scale: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir(scale)}/landing_lines.parquet")


def _ingestible_files(lines: pd.DataFrame) -> dict[str, str]:
    files = {}
    for path, header in lines[lines.line_no == 1][["file_path", "line"]].itertuples(index=False):
        parts = path.split("/")
        if len(parts) != 3 or not parts[2].endswith(".csv") or parts[1] not in DECLARED:
            continue
        if [n.strip().lower() for n in header.split(",")] == DECLARED[parts[1]]:
            files[path] = parts[1]
    return files


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_landing_line_errors_match_python_csv(spark, scale):
    lines = _lines(scale)
    files = _ingestible_files(lines)
    expected = set()
    for path, no, line in lines[["file_path", "line_no", "line"]].itertuples(index=False):
        if path not in files or no == 1 or not line.strip():
            continue
        entity = files[path]
        fields = _split(line)
        if len(fields) != len(DECLARED[entity]):
            expected.add((path, no, entity, "FIELD_COUNT", None))
            continue
        for name, dtype, text in zip(DECLARED[entity], TYPES[entity], fields):
            if text != "" and not _converts(text, dtype):
                expected.add((path, no, entity, "BAD_VALUE", name))
                break
    got = landing_jobs.landing_line_errors(spark, data_dir(scale)).toPandas()
    got_set = {(r.file_path, r.line_no, r.entity, r.reason, r.field) for r in got.itertuples(index=False)}
    assert got_set == expected
    assert len(got) == len(got_set)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_conform_quarantine_matches_python_csv(spark, scale):
    lines = _lines(scale)
    header = ",".join(DECLARED["orders"])
    heads = lines[(lines.line_no == 1) & (lines.line == header)]
    files = {p for p in heads.file_path if p.startswith("landing/orders/")}
    expected = {}
    for path, no, line in lines[["file_path", "line_no", "line"]].itertuples(index=False):
        if path not in files or no == 1 or not line.strip():
            continue
        fields = (_split(line) + [""] * 4)[:4]
        bad = [
            n for n, t, v in zip(DECLARED["orders"], TYPES["orders"], fields) if v != "" and not _converts(v, t)
        ]
        status = fields[3] if fields[3] != "" else None
        expected[(path, no)] = (status, tuple(bad))
    got = landing_jobs.conform_quarantine(spark, data_dir(scale)).toPandas()
    assert len(got) == len(expected)
    for r in got.itertuples(index=False):
        status, bad = expected[(r.file_path, r.line_no)]
        assert (r.order_status, tuple(r.bad_fields)) == (status, bad)
        if "order_date" not in bad and r.order_date is not None and not pd.isna(r.order_date):
            assert r.order_date.year in range(2025, 2028)


def test_order_date_is_read_as_utc(spark):
    rows = spark.createDataFrame(
        [("landing/orders/a.csv", 1, ",".join(DECLARED["orders"])), ("landing/orders/a.csv", 2, "7,3,2026-05-01 10:00:00,NEW")],
        "file_path string, line_no long, line string",
    )
    from tablewarden.operators.landing import conform_order_lines

    row = conform_order_lines(rows).first()
    assert row.order_date.replace(tzinfo=None) == datetime(2026, 5, 1, 10, 0, 0)
    assert row.bad_fields == []


def test_rows_with_bad_fields_are_stored_apart(spark, scratch_dir):
    rows = spark.createDataFrame([(1, []), (2, ["order_id"]), (3, [])], "line_no long, bad_fields array<string>")
    stored = landing.store_apart(rows, f"{scratch_dir}/orders")
    assert sorted(r.line_no for r in stored.collect()) == [1, 2, 3]
    assert [r.line_no for r in spark.read.parquet(f"{scratch_dir}/orders/quarantined=true").collect()] == [2]


def test_repeated_deliveries_ignore_the_order_of_lines(spark):
    files = {
        "landing/orders/b.csv": ["h", "1", "2", "2", ""],
        "landing/orders/a.csv": ["h", "2", "1", "2"],
        "landing/orders/c.csv": ["h", "2", "1", "1"],  # the same lines, but not as often
        "landing/orders/d.csv": ["H", "2", "1", "2"],
        "landing/orders/e.csv": ["h", "2 ", "1", "2"],
        "landing/payments/a.csv": ["h", "2", "1", "2"],
        "landing/orders/f.csv": ["h"],
        "landing/orders/g.csv": ["h", " "],
        "landing/orders/x/a.csv": ["h", "2", "1", "2"],
    }
    lines = [(path, k + 1, line) for path, content in files.items() for k, line in enumerate(content)]
    got = landing.repeated_deliveries(spark.createDataFrame(lines, "file_path string, line_no long, line string")).collect()
    assert [tuple(r) for r in got] == [("landing/orders/b.csv", "landing/orders/a.csv", "orders", 3)]
