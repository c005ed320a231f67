"""Reference SQL for verifying the results of the exact queries with DuckDB.

The statements in ``sql/`` target small tables and favour clarity over speed; Spark never runs them.
A leading ``-- uses: a b`` directive includes the CTEs ``a`` and ``b`` from ``sql/shared/``. Each
CTE is named after its file unless it overrides that with a ``-- named:`` directive.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def load_query_sql(query_name: str) -> str:
    """Load the SQL for the named query, including its shared CTEs."""
    return with_shared_ctes((_SQL_DIR / f"{query_name}.sql").read_text())


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for dependency in _parse_directive("uses", sql):
            cte = (_SQL_DIR / "shared" / f"{dependency}.sql").read_text()
            collect_ctes(cte)
            ctes[(_parse_directive("named", cte) or [dependency])[0]] = cte

    collect_ctes(statement)
    if not ctes:
        return statement
    cte_definitions = ",\n".join(
        f"{name} AS MATERIALIZED (\n{cte})" for name, cte in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM (\n{statement})"


def _parse_directive(directive: str, sql: str) -> list[str]:
    match = re.search(rf"^-- {directive}: (.+)$", sql, re.MULTILINE)
    return match[1].split() if match else []
