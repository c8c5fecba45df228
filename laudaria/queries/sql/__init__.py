"""Reference implementations of the queries in DuckDB SQL, over views named after the tables.

Each `<query>.sql` is a single SELECT. It may reference the files in `shared/` as if they were tables.
"""

import re
from importlib.resources import files
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return a self-contained SQL statement for each query, keyed by query name."""
    sql_dir = files(__name__)
    shared_ctes = _read_sql_files(sql_dir / "shared")
    return {
        name: _prepend_shared_ctes(sql, shared_ctes)
        for name, sql in _read_sql_files(sql_dir).items()
    }


def _read_sql_files(sql_dir: Traversable) -> dict[str, str]:
    sql_files = (file for file in sql_dir.iterdir() if file.name.endswith(".sql"))
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8"))
            for file in sql_files
        )
    )


def _prepend_shared_ctes(sql: str, shared_ctes: dict[str, str]) -> str:
    def resolve_dependencies(query: str) -> list[str]:
        referenced_names = [
            name for name in shared_ctes if re.search(rf"\b{name}\b", query)
        ]
        return [
            dependency
            for name in referenced_names
            for dependency in (*resolve_dependencies(shared_ctes[name]), name)
        ]

    cte_definitions = ",\n".join(
        f"{name} AS (\n{shared_ctes[name]})"
        for name in dict.fromkeys(resolve_dependencies(sql))
    )
    return (
        f"WITH {cte_definitions}\nSELECT * FROM (\n{sql})" if cte_definitions else sql
    )
