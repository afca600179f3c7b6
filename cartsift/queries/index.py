"""Query discovery and reference SQL lookup by name."""

import inspect
import pkgutil
import re
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

import cartsift.queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of every topic package, keyed by name."""
    topics = [
        module_info.name
        for module_info in pkgutil.iter_modules(cartsift.queries.__path__)
        if module_info.ispkg
    ]
    modules = [import_module(f"cartsift.queries.{topic}") for topic in topics]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def duckdb_sql(query: Query) -> str | None:
    """Return a query's equivalent DuckDB statement, over views named after the tables, or None if it has none.

    A ``-- uses:`` line in a ``.sql`` file lists the CTEs to include from the ``shared`` folder.
    An entry such as ``archive as mined`` aliases a CTE to the name that downstream CTEs read from.
    """
    sql_file = resources.files(query.__module__) / f"{query.__name__}.sql"
    if not sql_file.is_file():
        return None
    sql = sql_file.read_text(encoding="utf-8")
    ctes = ",\n".join(
        f"{name} AS (\n{body})" for name, body in _resolve_sql_definitions(sql).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})" if ctes else sql


def _resolve_sql_definitions(sql: str) -> dict[str, str]:
    """Recursively resolve the shared CTEs that ``sql`` uses, in dependency order."""
    ctes = {}
    for names in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
        for entry in names.split(", "):
            name, _, alias = entry.partition(" as ")
            body = (
                resources.files(cartsift.queries) / "shared" / f"{name}.sql"
            ).read_text(encoding="utf-8")
            ctes |= _resolve_sql_definitions(body) | {alias or name: body}
    return ctes
