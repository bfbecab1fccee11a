"""Load the DuckDB SQL reference implementations that tests compare query results against."""

from __future__ import annotations

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_sql_statement(name: str) -> str:
    """Load ``sql/<name>.sql`` with its dependencies as CTEs. Expects views named after the tables.

    The directive ``-- uses: a, b`` lets a file select from statements ``a`` and ``b``. With
    ``a AS t``, statement ``a`` also shadows table ``t`` in the dependencies listed after it.
    """
    ctes: dict[str, str] = {}
    _load_with_dependencies(name, ctes)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{body})" for cte_name, body in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"


def _load_with_dependencies(name: str, ctes: dict[str, str]) -> None:
    body = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    for directive in _USES_PATTERN.findall(body):
        for entry in directive.split(", "):
            dependency, _, alias = entry.partition(" AS ")
            _load_with_dependencies(dependency, ctes)
            if alias:
                ctes[alias] = f"SELECT * FROM {dependency}"
    ctes.setdefault(name, body)
