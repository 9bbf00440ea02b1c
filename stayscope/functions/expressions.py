"""Helpers for building SQL expressions in Python."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(value: str | int | float) -> str:
    """Return ``value`` as a SQL literal, preserving full precision for floats."""
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        # Escape ${...} because Spark applies variable substitution even inside quotes.
        return "'" + escaped.replace("${", "$\\{") + "'"
    return f"{float(value)!r}D" if isinstance(value, float) else str(value)


def is_in(expression: str, values: Iterable[str | int]) -> str:
    """Build an ``IN`` predicate, or ``false`` if ``values`` is empty."""
    in_list = ", ".join(literal(value) for value in values)
    return f"({expression}) IN ({in_list})" if in_list else "false"


def named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select``, ``groupBy`` and ``agg``."""
    return [F.expr(f"{sql} AS {name}") for name, sql in expressions.items()]


def map_columns(transform: Callable[[str], str], columns: Iterable[str]) -> list[str]:
    """Apply ``transform`` to each column, preserving column names."""
    return [f"{transform(column)} AS {column}" for column in columns]


def struct(expressions: Iterable[str]) -> str:
    """Combine expressions into a struct. Struct comparison is field by field and null-safe."""
    return f"struct({', '.join(expressions)})"


def explode_rows(rows: Iterable[Mapping[str, str]]) -> str:
    """Explode one row into several, each given as a mapping from column name to expression."""
    structs = (struct(f"{sql} AS {name}" for name, sql in row.items()) for row in rows)
    return f"inline(array({', '.join(structs)}))"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build a comma-separated list of the names whose condition is true; '' if there are none."""
    name_exprs = (
        f"IF({condition}, {literal(name)}, NULL)"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {', '.join(name_exprs)})"
