"""Plain SQL statements of what the exact jobs compute, one ``.sql`` file each.

Each statement reads the head-office tables as views under their own
names and states a job's result without Spark: aggregates written
directly, no helpers of the jobs. The test suite runs them on DuckDB and
compares them with the Spark jobs row for row. A line ``-- shared: name`` stands
for the text of ``shared/name.sql``, which several statements start with.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).with_name("sql")


def names() -> list[str]:
    """Names of the jobs that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def statement(name: str) -> str:
    """The SQL of one job."""
    return re.sub(r"(?m)^-- shared: (\w+)\n",
                  lambda part: (_HERE / "shared" / f"{part[1]}.sql").read_text(),
                  (_HERE / f"{name}.sql").read_text())
