"""Reference SQL queries for validating job output with DuckDB on small archives.

The queries are stored in the ``sql`` directory next to each job's code. They implement the rules directly,
using self-joins and decimals, and are designed independently of the Spark plans. A ``{name}`` placeholder
expands to the named query as a subquery.
"""

import re
from importlib.resources import files

_PACKAGES = ("teamscore.plans", "teamscore.streaming")


def statement(name: str) -> str:
    """Load the named query and expand its placeholders. It expects views named after the archive tables."""
    for package in _PACKAGES:
        sql_file = files(package) / "sql" / f"{name}.sql"
        if sql_file.is_file():
            return re.sub(
                r"\{(\w+)\}",
                lambda match: f"(\n{statement(match[1])})",
                sql_file.read_text("utf-8"),
            )
    raise KeyError(f"there is no statement named {name}")
