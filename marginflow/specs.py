"""Reference SQL queries for validating job output against another engine.

Each query lives in the `sql` directory next to its job and is written for DuckDB, with the input
tables exposed as views of the same name. A query may reference other queries by file name.
"""

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path


@cache
def statements() -> dict[str, str]:
    """Return the SQL text of every reference query, keyed by name."""
    paths = sorted(Path(__file__).parent.rglob("*.sql"))
    return {path.stem: path.read_text(encoding="utf-8").strip() for path in paths}


def get_dependencies(name: str) -> list[str]:
    """Return the names of the reference queries that the given query reads directly."""
    referenced_tables = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", statements()[name])
    return sorted(statements().keys() & referenced_tables)


def spec_sql(name: str) -> str:
    """Build one SQL statement with the given query and its transitive dependencies as CTEs."""
    dependencies, pending = {}, [name]
    while pending:
        current = pending.pop()
        if current not in dependencies:
            dependencies[current] = get_dependencies(current)
            pending += dependencies[current]
    sorted_names = TopologicalSorter(dependencies).static_order()
    ctes = ",\n".join(
        f"{cte} AS MATERIALIZED (\n{statements()[cte]}\n)" for cte in sorted_names
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
