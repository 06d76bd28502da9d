"""SQL statements of what jobs return, for checking them on an independent engine.

Each ``sql/<job>.sql`` file states in plain DuckDB SQL what the job of the
same name returns, over the stored tables registered as views under their
table names.  The test suite runs both and compares.
"""

from __future__ import annotations

from importlib import resources


def sql_text(job: str) -> str:
    return resources.files("aqframe.plans").joinpath("sql", f"{job}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    folder = resources.files("aqframe.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))
