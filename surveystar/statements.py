"""Reference SQL implementations of the queries.

Each package keeps them in its ``sql`` directory. They use the DuckDB dialect and aren't optimized
for scale. The tests run them to cross-check the results of the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"\{\{(\w+/\w+)\}\}")


def load_statement(name: str) -> str:
    """Load the SQL for ``package/statement``, expanding each ``{{package/statement}}`` include into a subquery."""
    return _INCLUDE.sub(
        lambda match: f"(\n{load_statement(match[1])})",
        _statement_file(name).read_text("utf-8"),
    )


def has_statement(name: str) -> bool:
    """Return whether ``package/statement`` exists. Queries with arbitrary IDs or approximate results have none."""
    return _statement_file(name).is_file()


def _statement_file(name: str) -> Traversable:
    package, stem = name.split("/")
    return resources.files(__package__).joinpath(package, "sql", f"{stem}.sql")
