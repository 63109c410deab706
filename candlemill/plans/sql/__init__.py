"""Reference implementations of the jobs in plain DuckDB SQL, not optimized for scale.

Tests compare each job with the reference query of the same name. Queries run in a UTC session over
views named after the input tables. A query's ``-- reads:`` line lists the other queries it depends
on; ``alias=name`` also exposes a dependency under an alias.
"""

import re
from importlib.resources import files

_READS_PATTERN = re.compile(r"^-- reads: (.+)$", re.MULTILINE)


def build_query(name: str) -> str:
    """Build the named reference query as a single statement, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}
    body = _resolve_dependencies(name, ctes)
    if not ctes:
        return body
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{body})"


def _resolve_dependencies(name: str, ctes: dict[str, str]) -> str:
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    for entry in (
        entry for line in _READS_PATTERN.findall(sql) for entry in line.split(", ")
    ):
        alias, _, dependency = entry.rpartition("=")
        if dependency not in ctes:
            ctes[dependency] = _resolve_dependencies(dependency, ctes)
        if alias:
            ctes[alias] = f"SELECT * FROM {dependency}\n"
    return sql
