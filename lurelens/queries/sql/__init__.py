"""Reference implementations of the queries in DuckDB SQL over the raw tables.

The statements use all-pairs comparisons and global sorts, so they only suit small datasets. Tests validate
the Spark queries against them. A statement can select from another by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources


@cache
def _load_sql_files() -> dict[str, str]:
    files = (
        file
        for file in resources.files(__package__).iterdir()
        if file.name.endswith(".sql")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }


@cache
def steps(name: str) -> dict[str, str]:
    """Return the named statement and its transitive dependencies, keyed by name in dependency order."""
    dependencies = [
        table
        for table in re.findall(r"(?:FROM|JOIN) (\w+)", _load_sql_files()[name])
        if table in _load_sql_files()
    ]
    return {
        step: sql
        for dependency in dependencies
        for step, sql in steps(dependency).items()
    } | {name: _load_sql_files()[name]}


def build_statement(name: str) -> str:
    """Build a self-contained query for the named statement, with its dependencies as materialized CTEs."""
    ctes = [f"{step} AS MATERIALIZED (\n{sql})" for step, sql in steps(name).items()]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
