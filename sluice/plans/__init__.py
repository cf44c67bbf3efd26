"""End-to-end feeds and reports.

Each public function of the plan modules that takes ``(spark, root)`` reads the
tables it needs below ``root`` and returns a DataFrame. Reference SQL for the
reports, where one can state the result, sits beside the code as ``*.sql``
files, written for DuckDB over the same tables registered as views.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL text ``<name>.sql`` kept beside the plan modules."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
