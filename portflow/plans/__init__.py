"""Named jobs. Each public job takes ``(spark, root)`` where ``root`` holds the
input Parquet datasets (``crossing_counts``, ``port_trade``, ``feed_lines``,
``feed_files``) and returns the result as a DataFrame.

Next to the modules lie DuckDB statements (``<job>.sql``) that state what some
jobs return in plain SQL; the test-suite runs both and compares them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The DuckDB statement stating the result of job ``name``."""
    return (_HERE / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
