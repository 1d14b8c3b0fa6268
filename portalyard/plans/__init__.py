"""Predefined queries. Each takes ``(spark, data_dir)``, reads input tables from ``data_dir`` and returns a DataFrame.

Queries that run a job write to a new scratch folder and return the written output. To persist the results or change
a parameter, call the underlying job or operator directly.
"""

from importlib.resources import files

_SQL_DIR = files(__name__) / "sql"


def queries_with_sql() -> list[str]:
    """List the queries that have a reference SQL implementation."""
    return sorted(
        file.name.removesuffix(".sql")
        for file in _SQL_DIR.iterdir()
        if file.name != "common_tables.sql"
    )


def duckdb_sql(query: str) -> str:
    """Return a query's reference SQL as a single DuckDB statement over views named after the input tables.

    The SQL is written for clarity rather than scale. The tests compare its result with the Spark query's.
    """
    common_sql, query_sql = (
        _SQL_DIR.joinpath(f"{name}.sql").read_text(encoding="utf-8")
        for name in ("common_tables", query)
    )
    return f"{common_sql}\nSELECT * FROM (\n{query_sql})"
