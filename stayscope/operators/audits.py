"""Data quality audits for manual review after an import or load. Findings never fail a job."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, named_columns, explode_rows
from stayscope.functions.text import folded, display_label
from stayscope.operators.numbering import with_list_position
from stayscope.schema import RATINGS

KEY_FIELDS = ("employee_number", "department", "job_role", "monthly_income")


@dataclass(frozen=True)
class PlausibleRange:
    """An inclusive range. ``highest`` is a number, another column's name, or None if unbounded."""

    column: str
    lowest: int
    highest: int | str | None = None

    @property
    def can_be_checked(self) -> str:
        columns = (
            [self.column, self.highest]
            if isinstance(self.highest, str)
            else [self.column]
        )
        return " AND ".join(f"{column} IS NOT NULL" for column in columns)

    @property
    def holds(self) -> str:
        if self.highest is None:
            return f"({self.column} >= {self.lowest})"
        return f"({self.column} BETWEEN {self.lowest} AND {self.highest})"


PLAUSIBLE_RANGES = (
    *(PlausibleRange(rating, 1, 4) for rating in RATINGS),
    PlausibleRange("age", 18, 100),
    PlausibleRange("monthly_income", 1),
    PlausibleRange("years_at_company", 0, "total_working_years"),
    PlausibleRange("years_in_current_role", 0, "years_at_company"),
)


def row_count(df: DataFrame) -> DataFrame:
    return df.selectExpr("count(*) AS total_employees")


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table."""
    tagged = (df.selectExpr(f"{i} AS source") for i, df in enumerate(tables.values()))
    counts = (
        {"table_name": literal(name), "row_count": f"count_if(source = {i})"}
        for i, name in enumerate(tables)
    )
    return reduce(DataFrame.union, tagged).selectExpr(explode_rows(counts))


def label_counts(df: DataFrame, column: str) -> DataFrame:
    """Return the ``row_count`` per normalized label. Nulls form their own group."""
    return (
        df.groupBy(column)
        .count()
        .groupBy(*named_columns(label=folded(column)))
        .agg(*named_columns(**{column: display_label(column)}, row_count="sum(count)"))
        .drop("label")
    )


def label_distribution(df: DataFrame, column: str, count_name: str) -> DataFrame:
    """Return ``label_counts`` ranked by descending count."""
    ranked = with_list_position(label_counts(df, column), "row_count DESC", column)
    return ranked.withColumnRenamed("row_count", count_name)


def duplicate_keys(df: DataFrame, key: str = "employee_number") -> DataFrame:
    """Return duplicate ``key`` values and their counts. Nulls are treated as equal."""
    return (
        df.groupBy(key)
        .agg(*named_columns(duplicate_count="count(*)"))
        .where("duplicate_count > 1")
    )


def null_scan(df: DataFrame, columns: Sequence[str] = KEY_FIELDS) -> DataFrame:
    """Return one row with the row count and each column's null count (null for an empty table)."""
    null_counts = (
        f"sum(CAST({column} IS NULL AS int)) AS null_{column}" for column in columns
    )
    return df.selectExpr("count(*) AS total_employees", *null_counts)


def count_implausible_values(
    df: DataFrame, ranges: Sequence[PlausibleRange] = PLAUSIBLE_RANGES
) -> DataFrame:
    """Count checked rows and range violations per column in a single scan."""
    return df.selectExpr(
        explode_rows(
            {
                "column_name": literal(expected.column),
                "checked_rows": f"count_if({expected.can_be_checked})",
                "violations": f"count_if({expected.can_be_checked} AND NOT {expected.holds})",
            }
            for expected in ranges
        )
    )


def as_findings(audit: str, counts: DataFrame) -> DataFrame:
    """Convert a two-column count table to the findings schema: ``audit``, ``item``, ``row_count``."""
    item_column, count_column = counts.columns
    return counts.selectExpr(
        f"{literal(audit)} AS audit",
        f"CAST({item_column} AS string) AS item",
        f"{count_column} AS row_count",
    )


def staging_findings(staging: DataFrame) -> DataFrame:
    """Union the four import audits: row count, attrition labels, duplicate keys and null key fields."""
    row_count_finding = {
        "audit": "'row_count'",
        "item": "CAST(NULL AS string)",
        "row_count": "total_employees",
    }
    null_findings = (
        {"audit": "'null_scan'", "item": literal(column), "row_count": f"null_{column}"}
        for column in KEY_FIELDS
    )
    return (
        null_scan(staging)
        .selectExpr(explode_rows([row_count_finding, *null_findings]))
        .union(
            as_findings("attrition_distribution", label_counts(staging, "attrition"))
        )
        .union(as_findings("duplicate_keys", duplicate_keys(staging)))
    )
