"""Row-level validation of an extract before it is loaded into the warehouse.

A row is valid if all required columns are non-null and its employee number is unique. All rows with
a duplicate key are rejected, even exact duplicates, as there is no way to tell which is correct.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import map_columns, named_columns, names_where
from stayscope.functions.text import cleaned
from stayscope.operators.audits import duplicate_keys
from stayscope.operators.grouping import filter_unique_keys
from stayscope.operators.joins import lookup_join
from stayscope.schema import EMPLOYEE_COLUMNS, REQUIRED_COLUMNS
from stayscope.sources.scratch import materialized

IS_COMPLETE = (
    "(" + " AND ".join(f"{column} IS NOT NULL" for column in REQUIRED_COLUMNS) + ")"
)


def missing_columns(required: Sequence[str] = REQUIRED_COLUMNS) -> str:
    """Return SQL for the sorted, comma-separated names of the required columns that are null."""
    return names_where({column: f"{column} IS NULL" for column in sorted(required)})


def rejection_reason_expr(is_duplicate: str) -> str:
    """Return SQL for a row's rejection reason, which is null for valid rows."""
    duplicate_reason = f"IF({is_duplicate}, 'repeated employee_number', NULL)"
    null_reason = f"concat('null in ', nullif({missing_columns()}, ''))"
    reasons = f"concat_ws('; ', {duplicate_reason}, {null_reason})"
    return f"IF({is_duplicate} OR NOT {IS_COMPLETE}, {reasons}, NULL)"


def materialize_duplicate_keys(extract: DataFrame) -> DataFrame:
    """Materialize the extract's ``duplicate_keys`` so Spark knows their size when planning a join.

    The result is usually small enough to broadcast, which avoids shuffling the wide rows.
    """
    return materialized(duplicate_keys(extract))


def with_rejection_reason(extract: DataFrame) -> DataFrame:
    """Return all extract rows unchanged, with a rejection ``reason`` (null for valid rows)."""
    flagged = lookup_join(
        extract, materialize_duplicate_keys(extract), ["employee_number"], "left"
    )
    reason = rejection_reason_expr("duplicate_count IS NOT NULL")
    return flagged.selectExpr(*EMPLOYEE_COLUMNS, f"{reason} AS reason")


def get_rejected_rows(extract: DataFrame) -> DataFrame:
    """Return the rows that fail validation, unchanged, each with its rejection ``reason``."""
    return with_rejection_reason(extract).where("reason IS NOT NULL")


def get_valid_rows(
    extract: DataFrame, columns: Sequence[str] = EMPLOYEE_COLUMNS
) -> DataFrame:
    """Return the employee number and cleaned ``columns`` of the valid rows, in a single scan."""
    output_columns = dict.fromkeys(["employee_number", *columns])
    df = extract.selectExpr(
        *map_columns(cleaned, output_columns), f"{IS_COMPLETE} AS is_complete"
    )
    return filter_unique_keys(df).where("is_complete").drop("is_complete")


def summarize_constraint_violations(extract: DataFrame) -> DataFrame:
    """Return a single row with the invalid row count and the violated constraints.

    Null flags are packed into one bitmask, so only three numbers per employee are shuffled.
    """
    bits = {column: 1 << index for index, column in enumerate(REQUIRED_COLUMNS)}
    null_mask = " + ".join(
        f"IF({column} IS NULL, {bit}L, 0L)" for column, bit in bits.items()
    )
    violation_exprs = {
        "unique employee_number": "bool_or(occurrences > 1 AND employee_number IS NOT NULL)",
        **{
            f"not null {column}": f"bit_or(nulls) & {bit}L != 0"
            for column, bit in bits.items()
        },
    }
    return (
        extract.groupBy("employee_number")
        .agg(*named_columns(occurrences="count(*)", nulls=f"bit_or({null_mask})"))
        .selectExpr(
            "coalesce(sum(IF(occurrences > 1 OR nulls != 0, occurrences, 0)), 0) AS bad_rows",
            f"array_remove(split({names_where(violation_exprs)}, ','), '') AS constraints",
        )
    )
