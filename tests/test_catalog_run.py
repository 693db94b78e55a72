"""A governance run asks each table once, also when it is started again, and logs each record once."""

from __future__ import annotations

import os
import uuid

import pytest

from tablewarden.operators import catalog_run
from tablewarden.operators.catalog import live_listing
from tablewarden.sinks.action_log import read_action_log

TABLES = "full_name string, catalog_name string, schema_name string, table_name string, table_type string, is_temporary boolean, comment string"
COLUMNS = "full_name string, column_name string, ordinal int, data_type string, is_nullable boolean, comment string"


def recording_client(folder: str, fails_on: str = ""):
    """A stand-in for the model, made up for the test: it notes every prompt in a file and may fail on one."""

    def ask(prompts):
        for prompt in prompts:
            if fails_on and fails_on in prompt:
                raise RuntimeError("the model is away")
            with open(os.path.join(folder, uuid.uuid4().hex), "w") as note:
                note.write(prompt)
        return [("COMPLETED", ["0.5" if "Current comment" not in p else "SUFFICIENT"]) if "t3" not in p else ("FAILED", None) for p in prompts]

    return ask


@pytest.fixture()
def listing(spark):
    tables = spark.createDataFrame([(f"c.s.t{i}", "c", "s", f"t{i}", "MANAGED", i == 9, f"About t{i}") for i in range(10)], TABLES)
    columns = spark.createDataFrame([(f"c.s.t{i}", "id", 1, "int", True, None) for i in range(10)], COLUMNS)
    samples = spark.createDataFrame([(k, "c.s.t1", "id", str(k)) for k in range(12)], "sample_id long, full_name string, column_name string, value string")
    return tables, columns, samples


def test_restarted_run_asks_only_what_is_open(spark, listing, scratch_dir, monkeypatch):
    monkeypatch.setattr(catalog_run, "REQUESTS_AT_ONCE", 2)
    asked, ledger, log = (os.path.join(scratch_dir, name) for name in ("asked", "ledger", "log"))
    os.mkdir(asked)

    def run(run_id, **client):
        return catalog_run.govern_catalog(*listing, recording_client(asked, **client), run_id, ledger, log)

    def prompts():
        return [open(os.path.join(asked, name)).read() for name in os.listdir(asked)]

    with pytest.raises(Exception, match="the model is away"):
        run("first", fails_on="About t5")
    answered = spark.read.parquet(ledger).count() if os.path.isdir(ledger) else 0
    before = len(prompts())
    records = run("first").collect()
    assert sorted(r.table_name for r in records) == [f"c.s.t{i}" for i in range(9)]  # without the temporary one
    assert len(prompts()) - before == 18 - answered
    assert {r.table_name: r.govern_success for r in records}["c.s.t3"] is False
    sample = next(p for p in prompts() if "Current comment: About t1\n" in p)
    assert 'id int (12 sampled rows, 12 of them with a value, 12 different values; smallest value: "0"; greatest value: "11"' in sample

    run("first")
    assert len(prompts()) - before == 18 - answered and read_action_log(spark, log).count() == 9
    assert run("second").count() == 9 and read_action_log(spark, log).count() == 18


def test_tables_of_the_live_catalog(spark, scratch_dir):
    name = f"live_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch_dir}'")
    spark.sql(f"CREATE TABLE {name}.orders (id INT COMMENT 'Key', day DATE) USING parquet COMMENT 'One row per order'")
    tables, columns = live_listing(spark, f"spark_catalog.{name}")
    full = f"spark_catalog.{name}.orders"
    assert [(r.full_name, r.comment) for r in tables.where("not is_temporary").collect()] == [(full, "One row per order")]
    found = columns.where(columns.full_name == full).orderBy("ordinal").collect()
    assert [(r.column_name, r.ordinal, r.data_type, r.comment) for r in found] == [("id", 1, "int", "Key"), ("day", 2, "date", None)]
