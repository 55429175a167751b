"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<job>.sql`` file reads the stored tables as views named after them
(``payments``, ``payment_events``, ``alert_messages``, ``city_countries``)
and returns the same rows as the Spark job of that name. The tests run both
and compare; the SQL is a statement of the result, not the way the jobs run.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_queries() -> dict[str, str]:
    """Job name to reference SQL, for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
