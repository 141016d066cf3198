"""Reference queries in DuckDB SQL, run over views named after the input tables.

The statements deliberately use unchunked per-vehicle windows and all-pairs joins. They are slow but
easy to verify, and serve as an independent check on the Spark plans. `{{name}}` includes the shared
subquery `parts/<name>.sql`.
"""

import re
from importlib.resources import files


def _expand_includes(sql: str) -> str:
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{part(match[1])})", sql)


def part(name: str) -> str:
    """Load a shared subquery and expand its includes."""
    return _expand_includes(
        (files(__name__) / "parts" / f"{name}.sql").read_text(encoding="utf-8")
    )


def load_statements() -> dict[str, str]:
    """Load the available reference SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): _expand_includes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(files(__name__).iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
