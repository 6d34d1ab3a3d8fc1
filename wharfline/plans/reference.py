"""Reference SQL for the jobs whose result plain SQL can state.

Each ``sql/<job>.sql`` file computes, over the raw feeds registered under their
table names (``products``, ``shipments``, ...), the rows the job of the same
name returns.  The statements are written for an embedded SQL engine such as
DuckDB and serve as an independent statement of each job's result in tests.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(job: str) -> str:
    return resources.files("wharfline.plans").joinpath("sql", f"{job}.sql").read_text()


def reference_jobs() -> list[str]:
    folder = resources.files("wharfline.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
