"""Reference SQL for DuckDB, one file per query, over the input tables as views.

Each file states in plain SQL what the query of the same name returns; the
tests run both and compare them row for row.  ``{{name}}`` in a file stands for
the rows of another query.
"""

from __future__ import annotations

import re
from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text of query ``name``."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: f"({reference_sql(m[1])})", text)
