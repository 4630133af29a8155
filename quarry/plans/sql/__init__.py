"""Reference SQL (DuckDB dialect) stating what the models return.

Each file is named for the model it describes and reads the raw tables by
their names. The test suite runs these statements in DuckDB over the same
Parquet tables and compares the rows with the Spark models.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Text of ``<name>.sql`` from this folder."""
    return (_HERE / f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
