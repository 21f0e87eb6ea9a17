"""DuckDB reference queries from the packages' `sql` directories.

The library never runs them. They are an independent SQL implementation that the tests compare the
Spark jobs against. A statement declares its dependencies on its first line, e.g. `-- uses: a, b`.
"""

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_statement_files(*extra_roots: Path) -> dict[str, Path]:
    """Map statement names to SQL files in the library and in the packages under `extra_roots`."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        file.stem: file for root in roots for file in sorted(root.glob("*/sql/*.sql"))
    }


def build_statement(name: str, *extra_roots: Path) -> str:
    """Build a runnable statement with all its dependencies as common table expressions."""
    files = find_statement_files(*extra_roots)
    sql_by_name: dict[str, str] = {}

    def add_with_dependencies(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        if sql.startswith(_USES_DIRECTIVE):
            for dependency in (
                sql.splitlines()[0].removeprefix(_USES_DIRECTIVE).split(",")
            ):
                add_with_dependencies(dependency.strip())
        sql_by_name.setdefault(cte_name, sql)

    add_with_dependencies(name)
    ctes = ",\n".join(
        f"{cte_name} as materialized (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"with {ctes}\nselect * from {name}"
