"""Reference SQL definitions of the queries, run by DuckDB against the input tables.

They live in the `sql` folder next to each query's code and favor readability over scalability. The
tests validate the Spark jobs against them.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _load_statements() -> dict[str, str]:
    files = sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    return {file.stem: file.read_text(encoding="utf-8") for file in files}


def has_definition(name: str) -> bool:
    return name in _load_statements()


def build_query(name: str) -> str:
    """Build the named query, including its transitive dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})" for cte in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    dependencies = filter(
        has_definition, re.findall(r"\b(?:FROM|JOIN) (\w+)", _load_statements()[name])
    )
    return list(
        dict.fromkeys(
            [
                *(
                    cte
                    for dependency in dependencies
                    for cte in _resolve_dependencies(dependency)
                ),
                name,
            ]
        )
    )
