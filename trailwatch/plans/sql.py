"""Independent reference implementations of the jobs in DuckDB SQL, used by the tests.

Each ``.sql`` file next to the jobs contains one query over the input tables, using the default
policy and as-of time. A query can reference other files by name. Free-text and approximate columns,
which SQL cannot reproduce exactly, are omitted and listed in a ``-- omits: a, b`` comment.
"""

from __future__ import annotations

import re
from graphlib import TopologicalSorter
from pathlib import Path

_SQL_FILES = {file.stem: file for file in Path(__file__).parent.glob("*/*.sql")}


def names() -> list[str]:
    """Return the names of all queries, including shared CTEs."""
    return sorted(_SQL_FILES)


def build_query(name: str) -> str:
    """Build a single SQL statement for the query, with its transitive dependencies as CTEs."""
    query_names = set(names())
    deps = {}
    pending = [name]
    while pending:
        current = pending.pop()
        deps[current] = sorted(
            query_names
            & set(re.findall(r"(?:FROM|JOIN) (\w+)", _read_sql_file(current)))
        )
        pending += [dep for dep in deps[current] if dep not in deps]
    ctes = (
        f"{cte_name} AS (\n{_read_sql_file(cte_name)})"
        for cte_name in TopologicalSorter(deps).static_order()
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"


def get_omitted_columns(name: str) -> list[str]:
    """Return the job's output columns that its reference query omits."""
    match = re.search(r"^-- omits: (.+)$", _read_sql_file(name), re.MULTILINE)
    return match.group(1).split(", ") if match else []


def query_covers_all_columns(name: str) -> bool:
    """Return whether the job has a reference query that covers all of its output columns."""
    return name in names() and not get_omitted_columns(name)


def _read_sql_file(name: str) -> str:
    return _SQL_FILES[name].read_text(encoding="utf-8")
