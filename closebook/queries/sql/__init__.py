"""Reference implementations of the queries in plain DuckDB SQL, independently specifying what each returns.

Statements read the snapshot's tables by name. The ``{{name}}`` placeholder expands to ``parts/name.sql``.
"""

import re
from importlib.resources import files


def names() -> list[str]:
    """Return the names of the queries that have a SQL implementation."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in files(__name__).iterdir()
        if entry.name.endswith(".sql")
    )


def render_sql(name: str) -> str:
    """Return a query's SQL with its shared fragments expanded recursively."""
    template = (
        files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8").strip()
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: render_sql(f"parts/{match[1]}"), template
    )
