"""Query registry: every public function in a ``queries`` module, each taking a session and a folder of tables."""

import inspect
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

QUERY_PACKAGES = (
    "operators.sales",
    "operators.members",
    "operators.receipts",
    "operators.uploads",
    "operators.quality",
    "operators.dashboard",
    "operators.insights",
    "operators.reports",
    "operators.agents",
    "operators.learning",
    "plans",
    "streaming",
)


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    modules = [
        import_module(f"{__package__}.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def equivalent_sql(query: Query) -> str | None:
    """Return the query's DuckDB SQL equivalent for the default period, or None if it cannot be expressed in SQL."""
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return sql_path.read_text(encoding="utf-8") if sql_path.is_file() else None
