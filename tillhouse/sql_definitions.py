"""Independent DuckDB SQL definitions of the jobs' expected results.

Each package has one `sql/<name>.sql` file per result, next to the Spark code that computes it. A file references
raw sources by name. It can also reference other results by declaring them on its first line, for example
`-- uses: silver_sales`. The tests run these queries alongside the jobs; the jobs never use them.
"""

from __future__ import annotations

from pathlib import Path

_USES_DIRECTIVE = "-- uses:"


def find_definition_files(*extra_roots: Path) -> dict[str, Path]:
    """Return the SQL files in the library and in `extra_roots`, keyed by result name."""
    roots = (Path(__file__).parent, *extra_roots)
    return {
        path.stem: path for root in roots for path in sorted(root.glob("*/sql/*.sql"))
    }


def build_duckdb_sql(name: str, *extra_roots: Path) -> str:
    """Build a single query for the result `name`, with all its dependencies as common table expressions."""
    files = find_definition_files(*extra_roots)
    sql_by_name: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        first_line = sql.partition("\n")[0]
        if first_line.startswith(_USES_DIRECTIVE):
            for dependency in first_line.removeprefix(_USES_DIRECTIVE).split(","):
                add_cte(dependency.strip())
        sql_by_name.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in sql_by_name.items()
    )
    return f"WITH RECURSIVE {ctes}\nSELECT * FROM {name}"
