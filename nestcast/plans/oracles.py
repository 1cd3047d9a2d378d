"""Reference SQL for DuckDB that states what a job returns, one ``.sql`` file per job.

The files live in ``sql/`` beside this module and are named for what they compute; the
tables are expected as DuckDB views named after the project tables. They serve as
independent checks of the Spark plans, which they never replace.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def all_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
