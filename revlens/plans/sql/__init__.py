"""Reference SQL for the analyses, written independently for DuckDB.

Each ``<name>.sql`` states what the analysis of the same name returns, over
views named after the input tables.  The test suite runs it with DuckDB and
compares the result with the Spark job's.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
