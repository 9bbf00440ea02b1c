"""Analytical queries on high-attrition segments and the factors associated with attrition."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import breakdowns, factors, merges
from stayscope.plans.views import publish_cube
from stayscope.sources.inputs import InputTables
from stayscope.sources.warehouse import ATTRITION_CUBE


def attrition_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a dashboard cube by department, role, overtime and tenure, with all subtotals."""
    with InputTables(spark, data_dir).standing_warehouse("fact", "job") as warehouse:
        publish_cube(warehouse)
        return warehouse.read(ATTRITION_CUBE)


def attrition_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare attrition per department between the extract and the earlier warehouse data."""
    tables = InputTables(spark, data_dir)
    return merges.attrition_year_over_year(tables.fact, tables.job, tables.extract)


def attrition_rate_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals for the attrition rate by department and role."""
    tables = InputTables(spark, data_dir)
    return breakdowns.rate_intervals(tables.fact, tables.job)


def attrition_by_income_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition by company-wide income decile."""
    return breakdowns.attrition_by_income_decile(InputTables(spark, data_dir).fact)


def approx_income_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate income percentiles per department for leavers and non-leavers."""
    tables = InputTables(spark, data_dir)
    return breakdowns.income_percentiles(tables.fact, tables.job)


def overtime_effect_adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the association of overtime with attrition, adjusted for role, level and tenure."""
    tables = InputTables(spark, data_dir)
    return breakdowns.overtime_effect(tables.fact, tables.job)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the retention rate by year of tenure, with and without overtime."""
    tables = InputTables(spark, data_dir)
    return breakdowns.retention_curve(tables.fact, tables.job)


def attrition_driver_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute attrition and lift for each value of fourteen attributes, excluding small groups."""
    return factors.attribute_lift(InputTables(spark, data_dir).star)


def driver_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly each of fourteen attributes is associated with attrition."""
    return factors.attribute_strength(InputTables(spark, data_dir).star)


def leaver_stayer_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare leavers with current employees on every measure in the fact table."""
    return factors.compare_leavers_with_stayers(InputTables(spark, data_dir).fact)


def high_attrition_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent combinations of conditions with at least 1.5x the company attrition rate."""
    tables = InputTables(spark, data_dir)
    return factors.high_attrition_patterns(tables.fact, tables.job)
