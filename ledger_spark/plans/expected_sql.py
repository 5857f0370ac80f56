"""Expected-result SQL of the jobs, for checking them against an independent engine.

Each job with an exactly defined result has a DuckDB query in ``sql/`` named
after the job. The queries read the landing tables as views under their own
names and share the definitions in ``sql/shared_ctes.sql`` (the fact, the
enriched fact and the template-mining steps), which :func:`expected_sql`
puts in front of them.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
SHARED = "shared_ctes"


def names() -> list[str]:
    """Jobs that have expected-result SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != SHARED)


def expected_sql(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    shared = (SQL_DIR / f"{SHARED}.sql").read_text()
    body = (SQL_DIR / f"{name}.sql").read_text().rstrip().rstrip(";")
    return f"WITH\n{shared}\nSELECT * FROM (\n{body}\n) AS result"
