"""Each job that has reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tablewarden.jobs import JOBS
from tablewarden.plans import reference_sql, reference_sql_names

from .conftest import assert_same_rows, data_dir, duckdb_result

NAMES = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("scale", ["sf0.01", "sf0.001"])
def test_job_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    expected = duckdb_result(reference_sql(name), folder)
    assert_same_rows(JOBS[name](spark, folder), expected)
