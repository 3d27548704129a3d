"""Reference implementations of the queries in plain DuckDB SQL.

The statements follow the business rules step by step and share no logic with the Spark plans, so they serve as both a
specification and a test oracle. Each is stored in the ``sql`` folder of its query's package and may use the common
table expressions in ``definitions.sql``. Those CTEs read attendance files from ``post_rows``, unless the statement
overrides the table on its first line, e.g. ``-- uploads: helpdesk_rows``.
"""

from __future__ import annotations

import re
from pathlib import Path

from rollbook.functions.text import WHITESPACE

_SQL_DIR = Path(__file__).parent


def list_query_sql_files() -> dict[str, Path]:
    """Return the paths of the reference SQL files, keyed by query name."""
    return {path.stem: path for path in sorted(_SQL_DIR.glob("*/sql/*.sql"))}


def expected_sql(query_name: str) -> str:
    """Return a DuckDB statement that computes the query's expected result from views named after the tables."""
    return expand_sql_definitions(
        list_query_sql_files()[query_name].read_text(encoding="utf-8")
    )


def expand_sql_definitions(statement: str) -> str:
    """Prepend the shared CTE definitions to a statement and substitute the ``:white_space`` placeholder."""
    definitions = (_SQL_DIR / "definitions.sql").read_text(encoding="utf-8")
    if uploads_match := re.match(r"-- uploads: (\w+)", statement):
        definitions = definitions.replace("post_rows", uploads_match[1])
    whitespace_sql = " || ".join(f"chr({ord(character)})" for character in WHITESPACE)
    return f"{definitions}SELECT * FROM (\n{statement}\n)".replace(
        ":white_space", whitespace_sql
    )
