"""SQL statements, kept beside the jobs, that state what some jobs return.

Each ``<name>.sql`` file in this folder is written for DuckDB over the
tables registered as views under their own names, and is compared with the
job's result in the tests.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` beside the jobs."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def over_value_counts(name: str) -> str:
    """As ``reference_sql``, for a statement over ``vc``, the value counts of all text columns."""
    return f"WITH vc AS ({reference_sql('city_value_counts').rstrip().rstrip(';')}\n) {reference_sql(name)}"


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
