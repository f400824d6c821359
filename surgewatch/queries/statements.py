"""Reference SQL implementations of the queries, written for DuckDB over the warehouse's tables.

They are not designed to scale and share no logic with the Spark code, so they validate it independently.
A statement in `sql/` can include another as a subquery with a `$name` placeholder.
"""

import re
from importlib import resources

_SQL_DIR = resources.files("surgewatch.queries") / "sql"


def has_sql_statement(name: str) -> bool:
    """Return whether a SQL statement with the given name exists."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def load_sql_statement(name: str) -> str:
    """Load a SQL statement, recursively expanding `$name` placeholders into subqueries."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$(\w+)", lambda match: f"(\n{load_sql_statement(match[1])})", template
    )
