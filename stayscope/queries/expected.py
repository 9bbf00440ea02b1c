"""Reference implementations of the queries in plain DuckDB SQL, used to verify their results.

The statements in ``sql/`` are written for clarity, not for scale, and share no code with the Spark
jobs. To verify a query, register the input tables by name and run the matching statement.
"""

from importlib.resources import files

_SQL_FOLDER = files("stayscope.queries") / "sql"

# Implementation-defined columns, constrained only by test invariants and omitted from the SQL.
UNCHECKED_COLUMNS = {
    "approx_changed_employees": ("approx_employees",),
    "approx_income_percentiles": ("p10_income", "p50_income", "p90_income"),
    "csv_rejected_lines": ("reason",),
    "dim_employee": ("employee_key",),
    "dim_employee_upsert": ("employee_key",),
    "dim_job": ("job_key",),
    "dim_job_append": ("job_key",),
    "fact_employee_snapshot": ("snapshot_id", "employee_key", "job_key"),
    "unloadable_rows": ("reason",),
    "warehouse_merge": ("snapshot_id", "employee_key", "job_key"),
    "warehouse_refresh": ("snapshot_id", "employee_key", "job_key"),
}

# Queries that return another query's result through a published view, and so share its SQL.
QUERY_ALIASES = {
    "key_driver_tenure_band": "attrition_by_tenure_band",
    "report_executive_summary": "executive_summary",
    "report_overtime_ranked": "key_driver_overtime",
}


def names() -> list[str]:
    """Return the sorted names of the queries that have reference SQL."""
    filenames = (
        entry.name for entry in _SQL_FOLDER.iterdir() if not entry.name.startswith("_")
    )
    return sorted([*(name.removesuffix(".sql") for name in filenames), *QUERY_ALIASES])


def sql(name: str) -> str:
    """Return the reference SQL for a query, prefixed with the shared definitions."""
    shared = (_SQL_FOLDER / "_shared.sql").read_text(encoding="utf-8")
    query = (_SQL_FOLDER / f"{QUERY_ALIASES.get(name, name)}.sql").read_text(
        encoding="utf-8"
    )
    return f"{shared}\nSELECT * FROM (\n{query})"
