"""Reference SQL for each query plan, used to validate its result on another engine."""

import re
from functools import cache
from importlib.resources import files


@cache
def _load_statements() -> dict[str, str]:
    subdirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    sql_files = (
        entry
        for subdir in subdirs
        for entry in subdir.iterdir()
        if entry.name.endswith(".sql")
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text(encoding="utf-8")
        for entry in sql_files
    }


def has_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _load_statements()


def load_sql(name: str) -> str:
    """Load the DuckDB query in ``<name>.sql``, replacing each ``${other}`` with ``other.sql`` as a subquery."""
    return re.sub(
        r"\$\{(\w+)\}",
        lambda match: f"(\n{load_sql(match[1])})",
        _load_statements()[name],
    )
