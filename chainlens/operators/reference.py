"""Reference SQL of the analytic queries, for checking them with another engine.

Each ``sql/<query>.sql`` file (here for analytics, in ``sources/sql`` for text
jobs) states, in plain SQL over views named after the
ledger tables (``chain_tx``, ``chain_blocks``, ``tx_lines``, ...), what the query of the same name
in :mod:`chainlens.plans.queries` returns. The SQL is written for clarity, not
speed: it is the specification the Spark plans are tested against.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [Path(__file__).parent / "sql", Path(__file__).parent.parent / "sources" / "sql"]


def reference_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    return {path.stem: path.read_text() for folder in SQL_DIRS for path in sorted(folder.glob("*.sql"))}
