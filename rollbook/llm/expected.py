"""Brute-force DuckDB SQL that defines the expected results of some queries, using views named after the tables."""

from __future__ import annotations

from pathlib import Path


def read_expected_sql(query_name: str) -> str:
    return (Path(__file__).parent / "sql" / f"{query_name}.sql").read_text(
        encoding="utf-8"
    )
