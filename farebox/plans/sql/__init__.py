"""Reference SQL for the jobs, one file per job, in DuckDB's dialect.

Each file states what its job returns as a plain query over the tables
registered as views under their own names.  The tests run these queries and
compare their rows with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """The query; ``{merged}`` in a file stands for the ticket table after the change feed."""
    query = (_HERE / f"{name}.sql").read_text()
    return query.replace("{merged}", reference_sql("apply_ticket_changes")) if "{merged}" in query else query


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
