"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each ``sql/<query>.sql`` file beside the jobs reads the raw tables as views
named after them; the tests run it next to the Spark job and compare.
"""

from __future__ import annotations

from importlib import resources


def load_oracles() -> dict[str, str]:
    """``{query name: SQL text}`` for every bundled statement."""
    folder = resources.files("skyway.plans") / "sql"
    return {p.name[:-4]: p.read_text(encoding="utf-8") for p in folder.iterdir() if p.name.endswith(".sql")}
