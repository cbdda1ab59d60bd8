"""Reference SQL for the queries, run on DuckDB against views named after the input tables.

The SQL favours clear correctness over performance. ``sql/terms`` holds the CTEs shared by several
queries, such as ``cells``.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"


def list_defined_queries() -> list[str]:
    """Return the sorted names of the queries that have a SQL definition."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query_name: str) -> str:
    """Load a query's reference SQL as a self-contained statement."""
    return with_shared_ctes(
        (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    )


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` references."""
    ctes = ",\n".join(
        f"{name} AS (\n{cte_sql})"
        for name, cte_sql in _referenced_ctes(statement).items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _referenced_ctes(statement: str) -> dict[str, str]:
    ctes = {}
    for name in re.findall(r"(?:FROM|JOIN) (\w+)", statement):
        path = _SQL_DIR / "terms" / f"{name}.sql"
        if path.exists():
            cte_sql = path.read_text(encoding="utf-8")
            ctes |= _referenced_ctes(cte_sql) | {name: cte_sql}
    return ctes
