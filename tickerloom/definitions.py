"""Reference DuckDB SQL for each job, stored in a `.sql` file next to the job.

The statements favour clarity over speed and share no code with the jobs, so tests can compare the
two implementations. A `-- uses: a, b` line declares a statement's dependencies.
"""

import functools
import re
from pathlib import Path


@functools.cache
def _load_sql_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.rglob("*.sql")
    }


def prepend_dependencies(statement: str) -> str:
    """Make a statement self-contained by prepending its transitive dependencies as CTEs."""
    dependencies = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(
            r"\w+", " ".join(re.findall(r"(?m)^-- uses:(.*)$", sql))
        ):
            collect_dependencies(_load_sql_statements()[name])
            dependencies[name] = _load_sql_statements()[name]

    collect_dependencies(statement)
    ctes = ",\n".join(f"{name} as (\n{sql})" for name, sql in dependencies.items())
    return f"with {ctes}\nselect * from (\n{statement})" if ctes else statement


def get_sql_definition(name: str) -> str:
    """Return `<name>.sql` as a self-contained query over views named after the input tables."""
    return prepend_dependencies(_load_sql_statements()[name])
