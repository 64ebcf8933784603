"""Reference SQL for checking jobs against an independent engine.

Each ``<query>.sql`` file beside a module states, in plain DuckDB SQL over the input tables
(registered as views under their names), what the job of that name returns. The SQL is
written differently from the Spark plans: dense calendars, self-joins and inequality joins
where the jobs use range frames, running maxima and aggregations.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE_DIR = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(PACKAGE_DIR.rglob("*.sql"))}
