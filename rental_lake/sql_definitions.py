"""Reference SQL for what the jobs compute, used as documentation and for cross-checking in DuckDB.

Each package keeps its definitions in its ``sql`` folder, one file per result. They read the input
tables by name, use 2026-06-15 as the reporting date, and favour readability over performance. A
first line ``-- uses: a, b`` declares dependencies on other definitions, which are included as CTEs.
"""

from functools import cache
from pathlib import Path

_DEPENDENCY_PREFIX = "-- uses:"


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_definition_names() -> set[str]:
    return set(_files())


def build_sql_statement(name: str) -> str:
    """Build a self-contained statement for the named definition, with its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _files()[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_DEPENDENCY_PREFIX):
            for dependency in (
                sql.partition("\n")[0].removeprefix(_DEPENDENCY_PREFIX).split(",")
            ):
                add_cte(dependency.strip())
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
