"""Job functions: each takes (spark, tables_dir) and returns the job's rows."""

from __future__ import annotations

import os

SQL_DIR = os.path.join(os.path.dirname(os.path.abspath(__file__)), "sql")


def reference_sql(name: str, **values: str) -> str:
    """The text of a reference SQL file in ``lotline/jobs/sql`` (standard SQL as DuckDB runs it).

    ``values`` take the place of their names in braces, such as ``{first}``.
    """
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as f:
        text = f.read()
    for key, value in values.items():
        text = text.replace("{" + key + "}", value)
    return text
