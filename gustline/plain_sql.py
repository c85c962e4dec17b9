"""Reference implementations of the queries in plain DuckDB SQL.

The statements live in the `sql` directory next to each package's queries. They favour simplicity
over scalability so that tests can verify the Spark code against them. A statement references the
dataset's tables by name and declares dependencies on other statements in a `-- needs:` line. If it
redefines an input table, `{{name}}` inlines another statement to run against the new input.
"""

import re
from pathlib import Path

_DEPENDENCY_PATTERN = re.compile(r"^-- needs: (.+)$", re.MULTILINE)
_PLACEHOLDER_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def find_statement_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map statement names to SQL files in this package and any `extra_dirs` with the same layout."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    return {
        path.stem: path
        for directory in search_dirs
        for path in directory.glob("*/sql/*.sql")
    }


def load_statement(name: str, *extra_dirs: Path) -> str:
    """Load `<name>.sql` with all its dependencies included as common table expressions."""
    files = find_statement_files(*extra_dirs)
    ordered_ctes: dict[str, str] = {}

    def add_cte(statement_name: str) -> None:
        sql = files[statement_name].read_text(encoding="utf-8")
        for line in _DEPENDENCY_PATTERN.findall(sql):
            for dependency in line.split(", "):
                add_cte(dependency)
        ordered_ctes[statement_name] = _PLACEHOLDER_PATTERN.sub(
            lambda match: load_statement(match[1], *extra_dirs), sql
        )

    add_cte(name)
    cte_list = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})"
        for cte_name, sql in ordered_ctes.items()
    )
    return f"WITH {cte_list}\nSELECT * FROM {name}"
