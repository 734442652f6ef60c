"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each ``sql/<job>.sql`` file computes what the job of the same name returns,
over views named after the input tables. The tests compare the Spark jobs
with these queries.
"""

from __future__ import annotations

from pathlib import Path

SQL_FOLDER = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Job name to reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_FOLDER.glob("*.sql"))}
