"""Warehouse constraint checks, implemented as queries because Parquet enforces no constraints.

Every check returns ``table_name``, ``check_name``, ``column_name`` and ``violations``. Passing
checks also produce a row, so results can be unioned into one report.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, named_columns, explode_rows
from stayscope.schema import REQUIRED_COLUMNS


class Key(NamedTuple):
    """A unique integer column in ``table``, optionally referenced by the ``used_by`` table."""

    table: str
    column: str
    used_by: str | None = None


def star_keys(fact: str, job: str, employee: str) -> list[Key]:
    """Return the key definitions for a star schema with the given table names."""
    return [
        Key(employee, "employee_number"),
        Key(employee, "employee_key", used_by=fact),
        Key(job, "job_key", used_by=fact),
        Key(fact, "snapshot_id"),
    ]


def check_not_null(
    df: DataFrame, table: str, columns: Sequence[str] = REQUIRED_COLUMNS
) -> DataFrame:
    """Count the nulls in each of ``columns`` in a single scan."""
    checks = (
        _check_result_row(table, "not_null", name, f"count(*) - count({name})")
        for name in columns
    )
    return df.selectExpr(explode_rows(checks))


def check_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Key], with_sizes: bool = False
) -> DataFrame:
    """Check uniqueness and referential integrity for each key.

    A 'unique' check counts duplicated key values, and a 'foreign_key' check counts orphaned rows.
    All checks share a single shuffle of per-value counts and need no join.
    ``with_sizes`` adds a 'size' row per key with the row count of its table.
    """
    key_dfs, checks = [], []
    for key_index, (table, column, used_by) in enumerate(keys):
        key_exprs = (f"{key_index} AS key", f"{column} AS value")
        key_dfs.append(
            tables[table].selectExpr(*key_exprs, "1 AS owners", "0 AS users")
        )
        checks.append(
            _check_result_row(
                table, "unique", column, f"count_if(key = {key_index} AND owners > 1)"
            )
        )
        if with_sizes:
            row_count = f"coalesce(sum(IF(key = {key_index}, owners, 0)), 0)"
            checks.append(_check_result_row(table, "size", column, row_count))
        if used_by is not None:
            key_dfs.append(
                tables[used_by].selectExpr(*key_exprs, "0 AS owners", "1 AS users")
            )
            orphan_count = (
                f"coalesce(sum(IF(key = {key_index} AND owners = 0, users, 0)), 0)"
            )
            checks.append(
                _check_result_row(used_by, "foreign_key", column, orphan_count)
            )
    return (
        reduce(DataFrame.union, key_dfs)
        .groupBy("key", "value")
        .agg(*named_columns(owners="sum(owners)", users="sum(users)"))
        .selectExpr(explode_rows(checks))
    )


def check_unique(tables: Mapping[str, DataFrame], keys: Sequence[Key]) -> DataFrame:
    """Return only the 'unique' checks from ``check_keys``."""
    return check_keys(tables, [key._replace(used_by=None) for key in keys])


def check_foreign_keys(
    tables: Mapping[str, DataFrame], keys: Sequence[Key]
) -> DataFrame:
    """Return only the 'foreign_key' checks from ``check_keys``."""
    referenced_keys = [key for key in keys if key.used_by is not None]
    return check_keys(tables, referenced_keys).where("check_name = 'foreign_key'")


def _check_result_row(
    table: str, check: str, column: str, violations: str
) -> dict[str, str]:
    return {
        "table_name": literal(table),
        "check_name": literal(check),
        "column_name": literal(column),
        "violations": violations,
    }
