"""Reference SQL of the jobs, for checking them with an independent engine.

Each ``sql/<job>.sql`` file states, in plain SQL over the stored tables (one
view per table, named like the table), what the job of the same name returns.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
