"""Discover queries and their SQL files by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable, Collection
from pathlib import Path

from pyspark.sql import DataFrame

_QUERIES_DIR = Path(__file__).parent
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_NESTED_QUERY_PATTERN = re.compile(
    r"\{(?P<query>[a-z_]+)(?: given (?P<given>[a-z_]+))?\}"
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every query package, keyed by name."""
    queries = {}
    for package in pkgutil.iter_modules([str(_QUERIES_DIR)], f"{__package__}."):
        if package.ispkg:
            members = vars(importlib.import_module(package.name))
            functions = {
                name: value
                for name, value in members.items()
                if inspect.isfunction(value)
            }
            queries |= {
                name: f
                for name, f in functions.items()
                if f.__module__ == package.name and name[0] != "_"
            }
    return queries


def discover_sql_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by the name of the result it computes."""
    return {path.stem: path for path in sorted(_QUERIES_DIR.glob("*/*.sql"))}


def build_sql(name: str, given: Collection[str] = ()) -> str:
    """Build a single DuckDB statement for a query, reading from views named after the input tables.

    Each file declares its dependencies in a ``-- uses:`` line. These become CTEs, except for those in ``given``,
    which an enclosing statement already defines. The placeholders ``{other}`` and ``{other given step}`` expand
    to another query's full statement, so that query can run on different inputs.
    """
    files, ctes = discover_sql_files(), {}

    def add_cte(step: str) -> None:
        if step in ctes or step in given:
            return
        sql = files[step].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes[step] = _NESTED_QUERY_PATTERN.sub(
            lambda match: build_sql(match["query"], [match["given"]]), sql
        )

    add_cte(name)
    clauses = ",\n".join(
        f"{step} AS MATERIALIZED (\n{sql})" for step, sql in ctes.items()
    )
    return f"WITH {clauses}\nSELECT * FROM {name}"
