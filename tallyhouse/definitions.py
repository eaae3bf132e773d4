"""Reference SQL definitions of the query results, in the DuckDB dialect.

Each package has a ``sql`` directory with one file per result. The files specify the expected
output as directly as possible, and the tests validate the Spark code against them. A
``-- Uses: a, b`` line declares a file's dependencies on other definitions.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_definition(name: str) -> bool:
    """Check whether ``name`` has reference SQL. Estimates and models have no exact result."""
    return name in _SQL_FILES


def build_sql_definition(name: str) -> str:
    """Build a standalone query for ``name`` over the landed tables, with dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for line in re.findall(r"^-- Uses: (.+)$", sql, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
