"""Reference SQL of the queries whose result plain SQL can state.

Each ``<query>.sql`` file beside the plans is a DuckDB query over the input
tables (registered as views under their table names); the tests compare
every such query's result with its Spark job.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load_oracle_sql() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}


ORACLE_SQL = load_oracle_sql()
