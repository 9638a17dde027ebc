"""DuckDB SQL reference implementations used to test the jobs.

The queries favour clarity over performance: for example, form is computed by joining every race
to every prior run. Each file declares its dependencies in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
from importlib import resources


def _read_sql_file(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text("utf-8")


def _resolve_dependencies(sql: str) -> dict[str, str]:
    ctes: dict[str, str] = {}
    for line in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
        for name in line.split(", "):
            ctes |= _resolve_dependencies(_read_sql_file(name)) | {
                name: _read_sql_file(name)
            }
    return ctes


def build_query(name: str) -> str:
    """Combine ``NAME.sql`` and its dependencies as CTEs in one query over the raw tables."""
    ctes = _resolve_dependencies(_read_sql_file(name)) | {name: _read_sql_file(name)}
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(
        file.name.removesuffix(".sql") for file in files if file.name.endswith(".sql")
    )
