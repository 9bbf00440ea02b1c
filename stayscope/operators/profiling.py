"""Data profiling for extracts before they are modelled."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from stayscope.functions.expressions import (
    map_columns,
    named_columns,
    names_where,
    struct,
)
from stayscope.functions.text import canonical
from stayscope.operators.grouping import group_by_with_empty_groups
from stayscope.operators.joins import lookup_join
from stayscope.operators.screening import materialize_duplicate_keys


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and integer columns: null, exact distinct and blank counts, max length, range.

    Columns of the same type share one scan and one shuffle of their distinct values. Splitting by
    type also keeps a unique 64-bit key from filling the hash tables that aggregate other columns.
    """
    columns_by_type: dict[str, list[str]] = {}
    for column, sql_type in df.dtypes:
        columns_by_type.setdefault(sql_type, []).append(column)
    profile_dfs = (
        _profile_columns_of_type(df, columns, sql_type)
        for sql_type, columns in columns_by_type.items()
    )
    return reduce(DataFrame.union, profile_dfs)


def _profile_columns_of_type(
    df: DataFrame, columns: Sequence[str], sql_type: str
) -> DataFrame:
    grouped_values = df.unpivot([], list(columns), "column_name", "value").groupBy(
        "column_name", "value"
    )
    text_expr = "value" if sql_type == "string" else "CAST(NULL AS string)"
    numeric_expr = "NULL" if sql_type == "string" else "value"
    blank_count_expr = (
        "sum(IF(trim(value) = '', count, 0))" if sql_type == "string" else "NULL"
    )
    return group_by_with_empty_groups(
        grouped_values.count(), "column_name", columns
    ).agg(
        *named_columns(
            null_count="coalesce(sum(count) FILTER (WHERE value IS NULL), 0)",
            distinct_count="count(value)",
            blank_count=f"CAST({blank_count_expr} AS bigint)",
            max_length=f"max(length({text_expr}))",
            min_value=f"min(CAST({numeric_expr} AS bigint))",
            max_value=f"max(CAST({numeric_expr} AS bigint))",
        )
    )


def find_duplicate_conflicts(extract_df: DataFrame) -> DataFrame:
    """Return row count, distinct record count and conflicting columns per duplicate employee number.

    Padding and case are ignored. Only rows with a duplicate employee number are compared, and
    identical records are aggregated before grouping by employee number.
    """
    compared_columns = sorted(
        column for column in extract_df.columns if column != "employee_number"
    )

    def has_conflict(column: str) -> str:
        value = f"record.{column}"
        return f"min({value}) != max({value}) OR count({value}) NOT IN (0, count(*))"

    return (
        lookup_join(
            extract_df,
            materialize_duplicate_keys(extract_df),
            ["employee_number"],
            "left_semi",
        )
        .groupBy(
            *named_columns(record=struct(map_columns(canonical, extract_df.columns)))
        )
        .count()
        .groupBy(*named_columns(employee_number="record.employee_number"))
        .agg(
            *named_columns(
                row_count="sum(count)",
                distinct_records="count(*)",
                differing_columns=names_where(
                    {column: has_conflict(column) for column in compared_columns}
                ),
            )
        )
    )
