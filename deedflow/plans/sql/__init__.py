"""Simple reference implementations of the queries in DuckDB SQL.

Each file is one SELECT over the exports, named after the query it implements. A ``-- uses:`` line
lists other files that it reads as tables. These statements exist to test the Spark jobs on small
datasets and are not designed to scale.
"""

import re
from importlib.resources import files


def _read_sql(name: str) -> str:
    return files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of ``name`` in topological order."""
    direct_deps = [
        dep
        for line in re.findall(r"^-- uses: (.*)$", _read_sql(name), re.MULTILINE)
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            resolved_dep
            for dep in direct_deps
            for resolved_dep in [*_resolve_dependencies(dep), dep]
        )
    )


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement for a query, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{table} AS (\n{_read_sql(table)})"
        for table in [*_resolve_dependencies(name), name]
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
