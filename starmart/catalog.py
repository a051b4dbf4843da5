"""Registry of named queries and the reference SQL that defines their expected results."""

from __future__ import annotations

import importlib
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]
Q = TypeVar("Q", bound=Query)

QUERY_PACKAGES = ("models", "plans", "quality", "reports", "ml", "streaming")

_queries: dict[str, Query] = {}


def query(function: Q) -> Q:
    """Register a ``(spark, data_dir)`` function under its name, for ``python -m starmart run``."""
    _queries[function.__name__] = function
    return function


def get_named_queries() -> dict[str, Query]:
    """Import all query modules and return the registered queries, sorted by name."""
    for name in QUERY_PACKAGES:
        package = importlib.import_module(f"starmart.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


@cache
def sql_statements() -> dict[str, str]:
    """Return the contents of each ``sql/<name>.sql`` file in the query packages, keyed by name."""
    sql_dirs = (resources.files(f"starmart.{name}") / "sql" for name in QUERY_PACKAGES)
    files = (
        file for sql_dir in sql_dirs if sql_dir.is_dir() for file in sql_dir.iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


def load_expected_sql(name: str) -> str:
    """Build a DuckDB reference query for tests that computes ``name`` naively from the exported tables.

    A file declares dependencies in a line such as ``-- uses: stg_orders, dim_produtos``. Each becomes a CTE.
    """
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_statements()[cte_name]
        uses_match = re.search(r"^-- uses: (.+)$", sql, re.MULTILINE)
        for dependency in uses_match[1].split(", ") if uses_match else ():
            add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
