"""Reference SQL for queries whose result plain SQL can state, one file per query.

Each file reads the catalogue tables as views named after them and states what the
query returns, independently of the Spark plan; the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_HERE.glob("*.sql"))}
