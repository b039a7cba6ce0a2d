"""DuckDB SQL stating what some jobs return, one ``<job>.sql`` file per job.

The SQL reads the source tables as views under their own names.  Tests run
it over the same tables and compare it with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
