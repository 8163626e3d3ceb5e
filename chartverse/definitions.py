"""DuckDB reference queries that define each deterministic job's expected output from the input tables.

The queries are stored one per file in the `sql` directories next to the jobs, and the tests compare job
output against them. They favour readability over performance. A query declares its dependencies on other
queries with a `-- uses: first, second` line.
"""

import re
from pathlib import Path


def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def list_query_names() -> list[str]:
    """Return all query names, including intermediate queries used only as dependencies."""
    return list(_find_sql_files())


def build_query(name: str) -> str:
    """Build a self-contained query with its dependencies inlined as common table expressions."""
    sql_files, ctes = _find_sql_files(), {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            sql = sql_files[cte_name].read_text(encoding="utf-8")
            for dependency in re.findall(
                r"\w+", "".join(re.findall(r"^-- uses:(.*)", sql, re.MULTILINE))
            ):
                add_cte(dependency)
            ctes[cte_name] = f"{cte_name} AS (\n{sql})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
