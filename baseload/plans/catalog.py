"""Look up built-in queries and their reference SQL by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PLANS_DIR = Path(__file__).parent


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in each topic's `queries` module, keyed by name."""
    topics = (
        module.name
        for module in pkgutil.iter_modules([str(_PLANS_DIR)])
        if module.ispkg
    )
    modules = [
        importlib.import_module(f"{__package__}.{topic}.queries") for topic in topics
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def has_reference_sql(name: str) -> bool:
    """Return whether the query has a reference SQL file."""
    return any(_PLANS_DIR.glob(f"*/{name}.sql"))


def read_reference_sql(name: str) -> str:
    """Load a query's reference DuckDB SQL, which reads from views named after the input tables.

    Reference SQL is used to validate the Spark jobs, so it implements the business rules literally
    and is not tuned for performance. A `{{other}}` placeholder expands to the SQL in `other.sql`.
    """
    (sql_path,) = _PLANS_DIR.glob(f"*/{name}.sql")
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{read_reference_sql(match[1])})",
        sql_path.read_text(),
    )
