"""DuckDB statements stating what each account and price job returns.

Each file is named after the job it describes and reads the tables as views
named after them. They serve as independent statements of the jobs' results,
so tests can compare a job with them row for row.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()
