"""Reference SQL statements for validating query results with DuckDB.

Each file in ``sql/`` is one SELECT over the raw tables. It may also reference another file's result by name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

SQL_FOLDER = files("signalcast.queries") / "sql"


def has_statement(name: str) -> bool:
    return (SQL_FOLDER / f"{name}.sql").is_file()


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as common table expressions."""
    sql_by_name: dict[str, str] = {}
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        sql_by_name[current] = (SQL_FOLDER / f"{current}.sql").read_text(
            encoding="utf-8"
        )
        dependencies[current] = list(
            filter(
                has_statement,
                re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[current]),
            )
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in sql_by_name
        ]
    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
