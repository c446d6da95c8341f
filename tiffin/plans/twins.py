"""Reference queries in DuckDB SQL that independently define each plan's expected output.

Each query is stored next to its plan, in a file named after it. It may use the shared views in `views/`, which
are prepended as common table expressions (CTEs). The tests compare each plan against its reference query.
"""

import re
from pathlib import Path

_PLANS = Path(__file__).parent
_VIEWS = {path.stem: path for path in _PLANS.glob("views/*.sql")}
_SQL_QUERIES = {
    path.stem: path
    for path in sorted(_PLANS.glob("*/*.sql"))
    if path.stem not in _VIEWS
}


def names() -> list[str]:
    return list(_SQL_QUERIES)


def statement(name: str) -> str:
    """Return a plan's reference query as a single SQL statement over the raw tables."""
    return prepend_required_views(_SQL_QUERIES[name].read_text())


def prepend_required_views(query: str) -> str:
    """Prepend the shared views that the query needs as CTEs, in dependency order."""
    ctes: dict[str, str] = {}

    def add_referenced_views(sql: str) -> None:
        for token in re.findall(r"\w+", sql):
            if token in _VIEWS and token not in ctes:
                view_sql = _VIEWS[token].read_text()
                add_referenced_views(view_sql)
                ctes[token] = f"{token} AS (\n{view_sql})"

    add_referenced_views(query)
    if not ctes:
        return query
    cte_sql = ",\n".join(ctes.values())
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})"
