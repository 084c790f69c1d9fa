"""Reference DuckDB SQL implementations for validating query results on small datasets.

The statements live in a ``sql`` directory next to the queries and favor clarity over scalability.
Two comment directives link them: ``-- uses: a, b`` includes other files as CTEs, and
``-- with: a = b`` substitutes file ``b`` wherever ``a`` is used.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_sql_spec(name: str) -> bool:
    """Return whether a SQL spec with this name exists."""
    return name in _SQL_FILES


def load_sql_spec(name: str) -> str:
    """Return the named SQL spec with its dependencies as CTEs, to run against a dataset's tables."""
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    overrides = dict(re.findall(r"(?m)^-- with: (\w+) = (\w+)$", statement))
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for line in re.findall(r"(?m)^-- uses: (.*)$", sql):
            for table in line.split(", "):
                if table not in dependencies:
                    definition = _SQL_FILES[overrides.get(table, table)].read_text(
                        encoding="utf-8"
                    )
                    collect_dependencies(definition)
                    dependencies[table] = definition

    collect_dependencies(statement)
    if not dependencies:
        return statement
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{sql})" for table, sql in dependencies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})"
