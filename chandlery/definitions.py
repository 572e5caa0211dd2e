"""Reference SQL definitions of job and report outputs, in the DuckDB dialect.

The queries favor readability over performance and share no code with the Spark jobs; tests compare the results of
the two. Each package stores its queries in its `sql` directory. A query can reference landed inputs by name, as well
as other queries declared in a `-- uses: a, b` directive. In that directive, `c as b` substitutes `c` for `b`
everywhere, and `c apart` resolves `c` in isolation so that its substitutions don't affect other dependencies.
"""

import re
from functools import cache
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def get_definition(name: str) -> str:
    """Return the SQL statement `name` with all of its dependencies included."""
    return with_dependencies(_load_statements()[name])


def with_dependencies(statement: str) -> str:
    """Prepend the direct and transitive dependencies of `statement` as common table expressions (CTEs)."""
    dependencies: dict[str, str] = {}
    _collect_dependencies(statement, dependencies)
    ctes = ",\n".join(f"{name} AS (\n{sql})" for name, sql in dependencies.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement})" if dependencies else statement


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _collect_dependencies(statement: str, dependencies: dict[str, str]) -> None:
    for entry in (
        entry for line in _USES_PATTERN.findall(statement) for entry in line.split(", ")
    ):
        source, _, alias = entry.partition(" as ")
        if entry.endswith(" apart"):
            dependencies[entry.split()[0]] = get_definition(entry.split()[0])
        elif (alias or source) not in dependencies:
            _collect_dependencies(_load_statements()[source], dependencies)
            dependencies[alias or source] = _load_statements()[source]
