"""DuckDB reference SQL for the queries whose result can be stated exactly.

Each ``sql/<query>.sql`` file beside this module computes one query over the
input tables registered as views under their table names, at the default
``as_of``. The tests compare every such query with its Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def load(name: str) -> str:
    """The reference SQL text of one query."""
    return (SQL_DIR / f"{name}.sql").read_text()
