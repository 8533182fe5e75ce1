"""Independent reference implementations of each query in plain DuckDB SQL.

A definition is a single SELECT in ``<package>/sql/<name>.sql``, next to the query's code. It references source
tables by name and declares dependencies on other definitions in a ``-- uses:`` comment. The jobs never run this
SQL; the tests use it to verify their results.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path

SQL_ROOT = Path(__file__).parent


def load_sql_definitions(roots: Iterable[Path] = (SQL_ROOT,)) -> dict[str, str]:
    """Return each definition under ``roots`` by name, as a complete statement with its dependencies as CTEs."""
    sql_by_name = {
        path.stem: path.read_text(encoding="utf-8")
        for root in roots
        for path in root.glob("*/sql/*.sql")
    }

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = re.findall(
            r"\w+",
            " ".join(re.findall(r"^-- uses:(.*)$", sql_by_name[name], re.MULTILINE)),
        )
        return list(
            dict.fromkeys(
                cte for dep in direct_deps for cte in (*resolve_dependencies(dep), dep)
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_by_name[cte]})"
            for cte in (*resolve_dependencies(name), name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sorted(sql_by_name)}
