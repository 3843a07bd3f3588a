"""Load the DuckDB SQL statements, stored next to the queries, that define expected results independently of Spark."""

from __future__ import annotations

import re
from pathlib import Path

SQL_LIBRARY_DIR = Path(__file__).parent


def load_statement(name: str, folder: Path = SQL_LIBRARY_DIR) -> str:
    """Load `<name>.sql` from under `folder`, inlining the library statement for each `{{other}}` as a subquery."""
    paths = list(folder.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(
            f"Expected one statement called {name!r} below {folder}, found {len(paths)}."
        )
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )
