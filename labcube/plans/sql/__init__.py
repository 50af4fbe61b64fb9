"""Reference SQL for the jobs, in DuckDB's dialect.

Each file states what one job returns in plain relational form (cells matched
by list containment, no early aggregation), over tables registered as views
under their own names.  Tests run it with DuckDB and compare the job's output
with it row for row.  ``{name}`` in a file stands for the text of ``name.sql``.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{(\w+)\}", lambda found: reference_sql(found[1]), text)


def available() -> list[str]:
    return sorted(
        p.name.removesuffix(".sql") for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
