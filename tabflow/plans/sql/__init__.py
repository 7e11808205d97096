"""Reference SQL for the jobs whose result can be stated exactly.

Each ``<job>.sql`` file states, in plain SQL over the base tables (as views
named after them), what the job of the same name returns. The test suite runs
them in DuckDB and compares with the Spark job; they are not used at run time.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text for job ``name``; where it reads another job's
    result, written ``{job}``, that job's SQL is put in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{(\w+)\}", lambda m: f"({reference_sql(m.group(1))})", text)


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
