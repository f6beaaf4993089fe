"""Catalog of predefined queries over a data folder, and their reference SQL.

A function named ``<name>_query`` takes ``(spark, data_dir)``. If it has an exact SQL equivalent,
``sql/<name>.sql`` in the same package holds the DuckDB version, and the tests compare the results.
"""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("sources", "operators", "models", "store", "reports", "streaming")
_SUFFIX = "_query"


def named_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        package_path = importlib.import_module(f"moodmill.{package}").__path__
        for module in pkgutil.iter_modules(package_path, f"moodmill.{package}."):
            members = vars(importlib.import_module(module.name))
            queries |= {
                n.removesuffix(_SUFFIX): f
                for n, f in members.items()
                if n.endswith(_SUFFIX)
            }
    return dict(sorted(queries.items()))


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions of lines, events and predictions to a SQL statement."""
    definitions = (resources.files("moodmill") / "sql/definitions.sql").read_text(
        "utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement}\n)"


def reference_sql_queries() -> dict[str, str]:
    """Return runnable DuckDB statements over a data folder's tables, keyed by query name."""
    statements = {}
    for package in _PACKAGES:
        for file in (resources.files("moodmill") / package / "sql").iterdir():
            statements[file.name.removesuffix(".sql")] = with_shared_definitions(
                file.read_text("utf-8")
            )
    return dict(sorted(statements.items()))
