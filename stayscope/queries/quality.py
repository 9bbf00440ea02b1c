"""Audits and constraint checks for the extract, the CSV exports and the existing warehouse."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import audits, constraints, csv_import, drift, profiling
from stayscope.sources.csv_exports import read_archived_exports
from stayscope.sources.inputs import (
    CSV_ARCHIVE,
    EXTRACT,
    EXISTING_STAR_TABLES,
    InputTables,
)


def audit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's rows, for reconciliation with the count reported by the source."""
    return audits.row_count(InputTables(spark, data_dir).extract)


def audit_attrition_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's rows per attrition label, largest first, to reveal unexpected labels."""
    extract_df = InputTables(spark, data_dir).extract
    return audits.label_distribution(extract_df, "attrition", "employee_count")


def audit_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate employee numbers in the extract."""
    return audits.duplicate_keys(InputTables(spark, data_dir).extract)


def audit_null_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's rows and the nulls in its four key fields."""
    return audits.null_scan(InputTables(spark, data_dir).extract)


def audit_implausible_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count values that pass validation but would distort bands, scores or means."""
    return audits.count_implausible_values(InputTables(spark, data_dir).extract)


def audit_warehouse_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of the three warehouse tables, each read by its qualified name."""
    with InputTables(spark, data_dir).standing_warehouse() as warehouse:
        return audits.table_counts(warehouse.star_tables())


def audit_fact_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows per attrition label, largest first."""
    return audits.label_distribution(
        InputTables(spark, data_dir).fact, "attrition", "employees"
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the extract's nulls in each column that the warehouse requires."""
    return constraints.check_not_null(InputTables(spark, data_dir).extract, EXTRACT)


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate values in the warehouse's keys and in the extract's employee number."""
    tables = InputTables(spark, data_dir)
    keys = [
        constraints.Key(EXTRACT, "employee_number"),
        *constraints.star_keys(**EXISTING_STAR_TABLES),
    ]
    return constraints.check_unique(
        {EXTRACT: tables.extract, **tables.star_tables()}, keys
    )


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fact rows with no match in the employee or job dimension."""
    tables = InputTables(spark, data_dir).star_tables()
    return constraints.check_foreign_keys(
        tables, constraints.star_keys(**EXISTING_STAR_TABLES)
    )


def check_types_and_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per column, the CSV values that are invalid integers or exceed the maximum length."""
    exports = read_archived_exports(InputTables(spark, data_dir).csv_archive)
    return csv_import.check_types_and_lengths(exports, CSV_ARCHIVE)


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of the extract: nulls, blanks, distinct values, ranges and lengths."""
    return profiling.profile_columns(InputTables(spark, data_dir).extract)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish exact duplicates from conflicting records for each duplicate employee number."""
    return profiling.find_duplicate_conflicts(InputTables(spark, data_dir).extract)


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each column's distribution drift between the warehouse and the extract."""
    tables = InputTables(spark, data_dir)
    return drift.compute_column_drift(tables.star, tables.extract)
