"""Load the reference SQL definitions stored alongside the batch and streaming queries."""

import re
from collections.abc import Mapping, Sequence
from pathlib import Path


def build_sql_definition(
    name: str,
    search_dirs: Sequence[Path] = (),
    overrides: Mapping[str, str] | None = None,
) -> str:
    """Build a single DuckDB statement from ``name.sql`` that reads views named after the input tables.

    A ``-- uses: a, b`` line declares a file's dependencies, which are included as common table expressions.
    ``search_dirs`` adds directories to search, and ``overrides`` maps a dependency to a replacement file.
    """
    sql_files = {
        path.stem: path
        for folder in (Path(__file__).parents[1], *search_dirs)
        for path in folder.rglob("*.sql")
    }
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = sql_files[(overrides or {}).get(cte_name, cte_name)].read_text(
            encoding="utf-8"
        )
        for dependency in re.findall(
            r"\w+", "".join(re.findall(r"(?m)^-- uses:(.*)$", sql))
        ):
            if dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = sql

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
