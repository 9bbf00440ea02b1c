"""Reference DuckDB SQL that computes the expected results of selected corpus queries."""

from importlib.resources import files


def sql(name: str) -> str:
    """Load the reference SQL for query ``name``. Its input tables must be registered by name."""
    return (files("stayscope.llm") / "sql" / f"{name}.sql").read_text()
