"""Reference SQL for the queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is DuckDB SQL over the input tables
registered as views under their own names.  Tests run it next to the Spark
query and compare the rows; the Spark query remains the implementation.
"""

from __future__ import annotations

from importlib import resources


def all_sql() -> dict[str, str]:
    """Query name -> reference SQL text."""
    folder = resources.files("shelfpulse.plans") / "sql"
    return {f.name[:-4]: f.read_text(encoding="utf-8")
            for f in folder.iterdir() if f.name.endswith(".sql")}
