"""Ready-made jobs over the record, attempt, state and checkpoint tables.

Each job is a function ``(spark, data_dir) -> DataFrame`` that reads the tables
it needs from ``data_dir`` (``<data_dir>/<table>.parquet``) and returns its
result without collecting it. Where a job's result can be stated in SQL, the
statement lives beside it in ``sql/<job>.sql`` and serves as its test.
"""

from __future__ import annotations

from importlib import resources


def result_sql(name: str) -> str | None:
    """The SQL statement that states what job ``name`` computes, if there is one."""
    f = resources.files(__package__).joinpath("sql", f"{name}.sql")
    return f.read_text() if f.is_file() else None


def all_result_sql() -> dict[str, str]:
    """Every job's SQL statement, by job name."""
    folder = resources.files(__package__).joinpath("sql")
    return {p.name[:-4]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
