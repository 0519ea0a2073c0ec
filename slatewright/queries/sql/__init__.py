"""DuckDB SQL reference implementations of the queries, used by the tests to verify the Spark results.

Each SQL file references the input tables by name, and may reference another file's result by that file's name.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from importlib.resources import files

STATEMENTS = {
    entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
    for entry in sorted(files(__name__).iterdir(), key=lambda entry: entry.name)
    if entry.name.endswith(".sql")
}


def build_statement(name: str) -> str:
    """Build a self-contained statement from ``<name>.sql`` by including its transitive dependencies as CTEs."""
    dependencies: dict[str, list[str]] = {}
    pending = [name]
    while pending:
        current = pending.pop()
        dependencies[current] = sorted(
            set(re.findall(r"(?:FROM|JOIN) (\w+)", STATEMENTS[current]))
            & STATEMENTS.keys()
        )
        pending += [
            dependency
            for dependency in dependencies[current]
            if dependency not in dependencies
        ]
    ctes = ",\n".join(
        f"{cte_name} AS (\n{STATEMENTS[cte_name]})"
        for cte_name in TopologicalSorter(dependencies).static_order()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
