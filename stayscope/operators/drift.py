"""Measure per-column distribution drift between the warehouse and a new extract."""

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, named_columns, explode_rows
from stayscope.functions.text import canonical
from stayscope.operators.dimensions import denormalize
from stayscope.operators.grouping import group_by_with_empty_groups
from stayscope.operators.numbering import with_running_totals
from stayscope.operators.screening import get_valid_rows
from stayscope.schema import (
    EMPLOYEE_ATTRIBUTES,
    FACT_VALUES,
    JOB_ATTRIBUTES,
    TEXT_COLUMNS,
    StarSchema,
)
from stayscope.sources.scratch import materialized

DRIFT_COLUMNS = (*EMPLOYEE_ATTRIBUTES, *JOB_ATTRIBUTES, *FACT_VALUES)


def compute_column_drift(star: StarSchema, extract: DataFrame) -> DataFrame:
    """Return each column's old, new and unseen-value row counts and its drift ``distance``.

    The distance is the Kolmogorov-Smirnov statistic for integer columns and the total variation
    distance for categorical columns. Both are derived from the same per-value counts. Proportions
    are compared by cross-multiplying the counts, so identical distributions give exactly 0. The
    distance is null if either dataset has no values.
    """
    old_df = denormalize(star)
    new_df = get_valid_rows(extract, DRIFT_COLUMNS)
    values = _unpivot_values(old_df, is_new=False).union(
        _unpivot_values(new_df, is_new=True)
    )
    counts = materialized(
        values.groupBy("place", "number", "label").agg(
            *named_columns(old="count_if(NOT is_new)", new="count_if(is_new)")
        )
    )
    totals = counts.groupBy("place").agg(
        *named_columns(sizes="struct(sum(old) AS old, sum(new) AS new)")
    )
    totals_by_column = totals.selectExpr(
        "map_from_entries(collect_list(struct(place, sizes)))"
    ).scalar()
    diff_expr = f"{_decimal_product('old', 'sizes[place].new')} - {_decimal_product('new', 'sizes[place].old')} AS gap"
    diffs = counts.withColumn("sizes", totals_by_column).selectExpr(
        *counts.columns, diff_expr
    )

    column_names = f"array({', '.join(map(literal, DRIFT_COLUMNS))})"
    common_columns = (f"{column_names}[place] AS column_name", "old", "new")
    numeric_diffs = with_running_totals(
        diffs.where("label IS NULL"), "gap", "number", ["place"], bits=32
    )
    all_diffs = numeric_diffs.selectExpr(
        *common_columns, "abs(total_before + gap) AS gap_so_far"
    ).unionByName(
        diffs.where("label IS NOT NULL").selectExpr(
            *common_columns, "greatest(gap, 0) AS surplus"
        ),
        allowMissingColumns=True,
    )
    numerator = "double(coalesce(max(gap_so_far), sum(surplus)))"
    return group_by_with_empty_groups(all_diffs, "column_name", DRIFT_COLUMNS).agg(
        *named_columns(
            old_rows="coalesce(sum(old), 0)",
            new_rows="coalesce(sum(new), 0)",
            unseen_rows="coalesce(sum(new) FILTER (WHERE old = 0), 0)",
            distance=f"try_divide({numerator}, double({_decimal_product('sum(old)', 'sum(new)')}))",
        )
    )


def _unpivot_values(records: DataFrame, is_new: bool) -> DataFrame:
    """Unpivot non-null values into ``number`` or ``label``, with the column index in ``place``."""
    row_exprs = (
        {
            "place": str(index),
            "number": "int(NULL)" if column in TEXT_COLUMNS else column,
            "label": canonical(column) if column in TEXT_COLUMNS else "string(NULL)",
        }
        for index, column in enumerate(DRIFT_COLUMNS)
    )
    values = records.selectExpr(explode_rows(row_exprs), f"{is_new} AS is_new")
    return values.where("number IS NOT NULL OR label IS NOT NULL")


def _decimal_product(left: str, right: str) -> str:
    return f"CAST({left} AS DECIMAL(18, 0)) * CAST({right} AS DECIMAL(18, 0))"
