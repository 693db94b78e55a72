"""Jobs of the library: each is a function of (spark, data_dir) returning a DataFrame.

Where a job's result can be stated in plain SQL, a ``<job>.sql`` file beside
the job module states it for DuckDB over the same parquet tables (registered as
views under their table names); the tests compare both.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The SQL statement of a job's result, or None when the job has none."""
    path = resources.files(__name__).joinpath(f"{name}.sql")
    return path.read_text() if path.is_file() else None


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
