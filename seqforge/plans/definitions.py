"""Reference SQL definitions of the queries, in DuckDB's dialect.

They specify each query's result without regard to scale, and the tests validate the Spark plans
against them. Each file contains one statement. It may read the input tables and, as a view, any
dependency listed in its `-- uses:` line: another query, or a step from the `steps` directory.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_definitions(*folders: Path) -> dict[str, str]:
    """Return a self-contained statement for each query in `folders`, with dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text()
        for folder in folders
        for path in folder.rglob("*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                step
                for dep in direct_deps
                for step in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{step} AS (\n{sql_by_name[step]})"
            for step in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    query_names = sorted(
        path.stem for folder in folders for path in folder.glob("*.sql")
    )
    return {name: build_statement(name) for name in query_names}
