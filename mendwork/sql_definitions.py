"""Reference SQL definitions of each job's output, written for DuckDB.

Each query is stored in the `sql` folder next to the job's code, in a file named after its function.
The queries favour clarity over scalability, and tests validate the Spark jobs against them. Within
a query, a `${name}` placeholder expands to another definition as a subquery.
"""

import re
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SUBQUERY = re.compile(r"\$\{(\w+)\}")


def list_sql_definitions() -> set[str]:
    """Return the names of all SQL definitions."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def load_sql_definition(name: str) -> str:
    """Load the named query and expand its placeholders so it references only base tables."""
    paths = list(_PACKAGE.glob(f"*/sql/{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"{len(paths)} SQL definitions are named {name}")
    return expand_subqueries(paths[0].read_text(encoding="utf-8"))


def expand_subqueries(statement: str) -> str:
    """Replace each `${name}` placeholder with the named definition as a subquery."""
    return _SUBQUERY.sub(
        lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
