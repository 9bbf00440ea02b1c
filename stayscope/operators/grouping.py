"""Helpers for deduplicating by key, counting leavers per group and adding overall aggregates.

Deduplication uses aggregations rather than window functions. Map-side partial aggregation reduces
each key to one row per task, so a skewed key costs no more to shuffle than any other.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

from stayscope.functions.expressions import literal, named_columns, struct
from stayscope.functions.text import HAS_LEFT

COUNT_TOTALS = {"employees": "sum(employees)", "attrition_yes": "sum(attrition_yes)"}


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key``, assuming that rows with the same key are identical."""
    record = struct(column for column in df.columns if column != key)
    return (
        df.groupBy(key)
        .agg(*named_columns(record=f"first({record})"))
        .selectExpr(key, "record.*")
    )


def filter_unique_keys(df: DataFrame, key: str = "employee_number") -> DataFrame:
    """Return the rows whose ``key`` is non-null and occurs exactly once."""
    record = struct(column for column in df.columns if column != key)
    return (
        df.where(f"{key} IS NOT NULL")
        .groupBy(key)
        .agg(*named_columns(occurrences="count(*)", record=f"first({record})"))
        .where("occurrences = 1")
        .selectExpr(key, "record.*")
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order_by`` for each combination of ``keys``; nulls sort first."""
    record = struct(column for column in df.columns if column not in keys)
    return (
        df.groupBy(*keys)
        .agg(*named_columns(record=f"max_by({record}, {struct(order_by)})"))
        .selectExpr(*keys, "record.*")
    )


def count_leavers(
    df: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Count ``employees`` and ``attrition_yes`` per group."""
    counts = named_columns(
        employees="count(*)", attrition_yes=f"count_if({HAS_LEFT})", **extra_aggregates
    )
    return df.groupBy(*keys).agg(*counts)


def roll_up_counts(
    counts: DataFrame, keys: Sequence[str], **extra_aggregates: str
) -> DataFrame:
    """Roll up the output of ``count_leavers`` to a coarser grain."""
    return counts.groupBy(*keys).agg(*named_columns(**COUNT_TOTALS, **extra_aggregates))


def with_overall_aggregates(groups: DataFrame, **aggregates: str) -> DataFrame:
    """Add an ``overall`` struct column with ``aggregates`` computed over all rows of ``groups``.

    Uses a scalar subquery because an unpartitioned window would move all rows to a single task.
    """
    fields = struct(f"{sql} AS {name}" for name, sql in aggregates.items())
    return groups.withColumn("overall", groups.selectExpr(fields).scalar())


def group_by_with_empty_groups(
    df: DataFrame, key: str, values: Sequence[str]
) -> GroupedData:
    """Group by ``key`` so that each of ``values`` has a group, even if ``df`` is empty.

    Each of these groups gets one placeholder row that is null in all other columns.
    """
    key_expr = (
        f"explode(array({', '.join(literal(value) for value in values)})) AS {key}"
    )
    placeholder_rows = df.sparkSession.sql(f"SELECT {key_expr}")
    return df.unionByName(placeholder_rows, allowMissingColumns=True).groupBy(key)
