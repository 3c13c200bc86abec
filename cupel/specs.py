"""Reference queries in DuckDB SQL that define each job's expected output for tests.

Each query is stored in the `sql` folder next to its job. It can reference the source tables, and
any other query by file name.
"""

import re
from collections.abc import Mapping
from pathlib import Path


def load_specs(*extra_roots: Path) -> dict[str, str]:
    """Load all queries, keyed by name, with their dependencies inlined as CTEs."""
    queries = {
        path.stem: path.read_text(encoding="utf-8").strip()
        for root in (Path(__file__).parent, *extra_roots)
        for path in sorted(root.glob("*/sql/*.sql"))
    }
    return {name: _inline_dependencies(name, queries) for name in queries}


def _inline_dependencies(name: str, queries: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte} AS (\n{queries[cte]}\n)"
        for cte in _resolve_dependency_order(name, queries)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependency_order(name: str, queries: Mapping[str, str]) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    direct_deps = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", queries[name])
        if table in queries
    ]
    all_deps = [
        dep
        for table in direct_deps
        for dep in _resolve_dependency_order(table, queries)
    ]
    return list(dict.fromkeys([*all_deps, name]))
