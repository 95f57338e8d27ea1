"""Discover the built-in queries and load their reference SQL definitions.

Each query takes a SparkSession and a data directory. Its definition, written in DuckDB SQL, is
stored next to its module as ``<query name>.sql``. Definitions are written independently of the
Spark code, and the tests check each query's output against its definition.
"""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "sources",
    "warehouse",
    "restore",
    "quality",
    "orders",
    "changes",
    "reports",
    "streaming",
    "mining",
)

# CTEs available to every SQL definition, each defined by a file in the plans package.
SHARED_RELATIONS = ("facts", "links", "line_versions")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every package's ``queries`` module, keyed by name."""
    modules = [import_module(f"tillhouse.{package}.queries") for package in PACKAGES]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def load_sql_definition(query: Query) -> str | None:
    """Return the SQL statement that computes ``query`` from the input tables, or None if undefined.

    Definitions omit non-deterministic columns, such as surrogate keys.
    """
    sql_path = Path(inspect.getfile(query)).with_name(f"{query.__name__}.sql")
    return with_shared_relations(_read_text(sql_path)) if sql_path.exists() else None


def with_shared_relations(statement: str) -> str:
    """Wrap a SQL query so that it can select from ``SHARED_RELATIONS``."""
    plans_dir = Path(__file__).with_name("plans")
    ctes = (
        f"{name} AS (\n{_read_text(plans_dir / f'{name}.sql')})"
        for name in SHARED_RELATIONS
    )
    return f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement})"


def _read_text(path: Path) -> str:
    return path.read_text(encoding="utf-8")
