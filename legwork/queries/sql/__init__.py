"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify results.

A statement may declare dependencies with a leading ``-- uses: a, b``. The named statements are
prepended as common table expressions. Metrics are rounded as decimals, because DuckDB rounds a
double by its binary value and would round 1.005 down.
"""

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).parent

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statement(name: str, folder: Path = SQL_FOLDER) -> str:
    """Load a SQL statement with its dependencies inlined as CTEs, searching ``folder`` first."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = folder / f"{cte_name}.sql"
        sql = (path if path.exists() else SQL_FOLDER / path.name).read_text(
            encoding="utf-8"
        )
        for line in _USES_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
