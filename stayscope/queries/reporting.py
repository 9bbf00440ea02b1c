"""The standard attrition reports, run directly or through their published views."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.tenure import tenure_band
from stayscope.operators import reports
from stayscope.plans import views
from stayscope.sources.inputs import InputTables


def tenure_banding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a tenure band to each fact row."""
    return InputTables(spark, data_dir).fact.selectExpr(
        "snapshot_id",
        "employee_key",
        "years_at_company",
        f"{tenure_band()} AS tenure_band",
    )


def attrition_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-wide headcount, leavers and attrition rate."""
    return reports.ATTRITION_OVERALL.run(InputTables(spark, data_dir).fact)


def attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, leavers and attrition rate by department."""
    tables = InputTables(spark, data_dir)
    return reports.ATTRITION_BY_DEPARTMENT.run(tables.fact, job=tables.job)


def attrition_by_jobrole(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, leavers and attrition rate by department and job role."""
    tables = InputTables(spark, data_dir)
    return reports.ATTRITION_BY_JOBROLE.run(tables.fact, job=tables.job)


def attrition_by_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, leavers and attrition rate by overtime status."""
    tables = InputTables(spark, data_dir)
    return reports.ATTRITION_BY_OVERTIME.run(tables.fact, job=tables.job)


def attrition_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headcount, leavers and attrition rate by tenure band."""
    return reports.ATTRITION_BY_TENURE_BAND.run(InputTables(spark, data_dir).fact)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall attrition with mean income, tenure, work-life balance and job satisfaction."""
    return reports.EXECUTIVE_SUMMARY.run(InputTables(spark, data_dir).fact)


def key_driver_department_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition for department-role groups large enough to have a meaningful rate."""
    tables = InputTables(spark, data_dir)
    return reports.KEY_DRIVER_DEPARTMENT_ROLES.run(tables.fact, job=tables.job)


def key_driver_overtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition, job satisfaction and work-life balance by overtime, highest rate first."""
    tables = InputTables(spark, data_dir)
    return reports.rank_overtime_groups(
        reports.OVERTIME_IMPACT.run(tables.fact, job=tables.job)
    )


def report_top_department_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten department-role groups by attrition rate, excluding small groups."""
    return reports.top_department_roles(key_driver_department_role(spark, data_dir))


def report_tenure_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by tenure band, largest band first."""
    return reports.rank_tenure_bands(attrition_by_tenure_band(spark, data_dir))


def _publish_and_read_view(
    spark: SparkSession, data_dir: str, view: str, *roles: str
) -> DataFrame:
    with InputTables(spark, data_dir).standing_warehouse(*roles) as warehouse:
        views.publish_views(warehouse, {view: views.ALL_VIEWS[view]})
        return warehouse.read_view(view)


def key_driver_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attrition by tenure band from its published executive view."""
    return _publish_and_read_view(spark, data_dir, "v_key_driver_tenure_band", "fact")


def report_executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the executive summary from its published view."""
    return _publish_and_read_view(spark, data_dir, "v_executive_summary", "fact")


def report_overtime_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published overtime view, highest attrition rate first."""
    overtime_df = _publish_and_read_view(
        spark, data_dir, "v_key_driver_overtime", "fact", "job"
    )
    return reports.rank_overtime_groups(overtime_df)


def publish_kpi_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five KPI views, read each by name, and return their union."""
    with InputTables(spark, data_dir).standing_warehouse("fact", "job") as warehouse:
        views.publish_views(warehouse, views.KPI_VIEWS)
        return views.union_kpi_views(warehouse)


def publish_executive_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the six executive views, export the briefing, and return each view's coverage."""
    with InputTables(spark, data_dir).standing_warehouse() as warehouse:
        views.publish_views(warehouse, views.EXECUTIVE_VIEWS)
        views.export_briefing(warehouse)
        return views.view_coverage(warehouse, views.EXECUTIVE_VIEWS)


def publish_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all eleven views and return the row and employee counts for each."""
    with InputTables(spark, data_dir).standing_warehouse() as warehouse:
        views.publish_views(warehouse)
        return views.view_coverage(warehouse, views.ALL_VIEWS)
