"""Statistics and sampled values of columns."""

from __future__ import annotations

import pytest

from tablewarden.jobs import JOBS
from tablewarden.operators.samples import value_samples
from tablewarden.plans import reference_sql

from .conftest import assert_same_rows, data_dir, duckdb_result


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_column_statistics_match_reference_sql(spark, scale):
    requests = JOBS["column_comment_requests"](spark, data_dir(scale))
    assert_same_rows(requests.drop("request_id", "prompt"), duckdb_result(reference_sql("column_comment_statistics"), data_dir(scale)))
    some = requests.limit(50).collect()
    assert requests.select("request_id").distinct().count() == requests.count()
    for row in some:
        for part in (row.full_name, row.column_name, row.data_type, f"{row.sampled} sampled", *row.examples, row.min_value or ""):
            assert part in row.prompt


def samples(table, **settings):
    return {r.column_name: set(r.examples) for r in value_samples(table, **settings).collect()}


def test_value_samples_depend_on_the_set_of_values_alone(spark):
    rows = [(i % 5000, f"v{i % 3}" if i % 7 else None, None) for i in range(20_000)]
    table = spark.createDataFrame(rows, "id long, few string, none string")
    whole = samples(table)
    assert len(whole["id"]) == 20 and whole["few"] == {"v0", "v1", "v2"} and whole["none"] == set()
    assert samples(table.distinct().repartition(7)) == whole
    assert samples(table, seed=1)["id"] != whole["id"]
    part = table.where("id % 2 = 0")
    assert {v for v in whole["id"] if int(v) % 2 == 0} <= samples(part)["id"]


def test_every_value_is_as_likely_however_frequent(spark):
    """Half of all rows hold one value; it is drawn as seldom as any other one."""
    table = spark.range(4000).selectExpr("if(id % 2 = 0, 0, id % 100 + 1) AS v")
    drawn = [samples(table, k=10, seed=seed)["v"] for seed in range(12)]
    assert all(len(values) == 10 for values in drawn) and sum("0" in values for values in drawn) <= 8
