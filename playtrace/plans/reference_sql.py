"""Reference SQL (DuckDB dialect) for the named queries, used to test them.

Each query has its own file in ``sql/`` holding its final ``SELECT``; the stages
it reads are shared in ``sql/stages.sql``. The SQL reads tables registered
under their own names (``game_log``, ``motion_lookup``, ``segment_store``) and
is written independently of the Spark plans, for example ``EXISTS ... BETWEEN``
where the Spark plan runs a sweep line, so the two check each other.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
STAGES = "stages"


def reference_names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != STAGES)


def reference_sql(name: str) -> str:
    """The complete SQL of one query: the shared stages, then its final ``SELECT``."""
    final = (SQL_DIR / f"{name}.sql").read_text()
    stages = (SQL_DIR / f"{STAGES}.sql").read_text()
    literal = "true" if name.endswith("_literal") else "false"
    return f"WITH RECURSIVE params AS (SELECT {literal} AS literal),\n{stages}\n{final}"
