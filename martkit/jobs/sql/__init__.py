"""Reference SQL (DuckDB dialect) stating what each query returns.

Each file is named after the query whose result it states and runs over the
raw tables registered as views under their own names. Tests compare the
Spark jobs with these statements.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent


def load(name: str) -> str:
    """Text of ``<name>.sql``."""
    return (_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
