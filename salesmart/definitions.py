"""Reference SQL definitions of the queries, in the DuckDB dialect.

Each package stores them in its ``sql`` directory, one file per result. They are written for clarity
rather than scale, and the tests validate the Spark output against them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from pathlib import Path


def load_definitions(*extra_package_dirs: Path) -> dict[str, str]:
    """Load all SQL definitions, keyed by name. A definition may reference another as a table."""
    package_dirs = [*Path(__file__).parent.iterdir(), *extra_package_dirs]
    return {
        path.stem: path.read_text()
        for folder in package_dirs
        for path in folder.glob("sql/*.sql")
    }


def build_standalone_sql(name: str, definitions: Mapping[str, str]) -> str:
    """Build a standalone query over the raw tables, including its dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        for dependency in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", definitions[cte_name]):
            if dependency in definitions and dependency not in ctes:
                add_cte(dependency)
        ctes[cte_name] = f"{cte_name} AS (\n{definitions[cte_name]})"

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"
