"""Reference SQL for validating query results against a second engine (DuckDB).

Each package has one file per result in its ``sql`` directory. A file can read the raw tables and the results of any
dependencies listed in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _parse_dependencies(statement: str) -> list[str]:
    return [
        name
        for line in re.findall(r"^-- uses: (.+)$", statement, re.MULTILINE)
        for name in line.split(", ")
    ]


def has_sql(name: str) -> bool:
    """Return whether reference SQL exists for ``name``."""
    return name in _load_statements()


def build_reference_sql(name: str) -> str:
    """Build a self-contained SQL statement for ``name``, with its dependencies as CTEs."""
    statements = _load_statements()
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        dependencies[current] = _parse_dependencies(statements[current])
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    cte_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{statements[cte_name]})"
        for cte_name in cte_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
