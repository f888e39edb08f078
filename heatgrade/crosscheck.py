"""Reference SQL for the expected output of each job with its `heatgrade.campaign` parameters.

The statements live in `sql/` directories next to the jobs, target DuckDB, and favor obvious
correctness over performance. Tests run them against the same tables as the jobs. A
`-- uses: a, b` line declares dependencies on other statements, which are included as CTEs.
"""

import re
from collections.abc import Iterable
from pathlib import Path

_SQL_LIBRARY_DIR = Path(__file__).parent


def load_statements(extra_dirs: Iterable[Path] = ()) -> dict[str, str]:
    """Load each statement in the library and `extra_dirs` as a standalone query, keyed by name."""
    sql_by_name = {
        file.stem: file.read_text(encoding="utf-8")
        for directory in (_SQL_LIBRARY_DIR, *extra_dirs)
        for file in sorted(directory.rglob("*.sql"))
    }
    return {name: _build_query_with_ctes(name, sql_by_name) for name in sql_by_name}


def _build_query_with_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in _resolve_dependencies(name, sql_by_name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str, sql_by_name: dict[str, str]) -> list[str]:
    """Return the transitive dependencies of `name` in topological order, followed by `name`."""
    directives = re.findall(r"^-- uses: (.*)$", sql_by_name[name], flags=re.MULTILINE)
    direct_deps = [dep for directive in directives for dep in directive.split(", ")]
    return list(
        dict.fromkeys(
            [
                *(
                    resolved
                    for dep in direct_deps
                    for resolved in _resolve_dependencies(dep, sql_by_name)
                ),
                name,
            ]
        )
    )
