"""SQL statements of what the dataset jobs compute, for checking them.

Each `.sql` file beside the operator modules states one job's result over
the raw tables (raw_movies, raw_ratings, query_requests) in portable SQL
(DuckDB dialect).  Jobs whose result is a random draw have no statement.
"""

from __future__ import annotations

from importlib import resources


def sql_statements() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a statement."""
    folder = resources.files("marquee.operators") / "sql"
    out = {}
    for item in sorted(folder.iterdir(), key=lambda p: p.name):
        if item.name.endswith(".sql"):
            out[item.name[:-4]] = item.read_text(encoding="utf-8")
    return out
