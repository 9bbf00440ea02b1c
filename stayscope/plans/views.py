"""The reporting layer: named views that always reflect the current star schema data."""

from collections.abc import Iterable, Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal
from stayscope.operators import reports
from stayscope.operators.breakdowns import attrition_cube
from stayscope.session import run_concurrently
from stayscope.sources.versions import VersionedFolder
from stayscope.sources.warehouse import ATTRITION_CUBE, DIM_JOB, FACT, Warehouse
from stayscope.sources.writing import write_parquet

KPI_VIEWS = {
    "v_attrition_overall": reports.ATTRITION_OVERALL,
    "v_attrition_by_department": reports.ATTRITION_BY_DEPARTMENT,
    "v_attrition_by_jobrole": reports.ATTRITION_BY_JOBROLE,
    "v_attrition_by_overtime": reports.ATTRITION_BY_OVERTIME,
    "v_attrition_by_tenure_band": reports.ATTRITION_BY_TENURE_BAND,
}
EXECUTIVE_VIEWS = {
    "v_executive_summary": reports.EXECUTIVE_SUMMARY,
    "v_key_driver_department_role": reports.KEY_DRIVER_DEPARTMENT_ROLES,
    "v_key_driver_overtime": reports.OVERTIME_IMPACT,
    "v_key_driver_tenure_band": reports.ATTRITION_BY_TENURE_BAND,
    "v_risk_segments_current_employees": reports.RISK_SEGMENTS,
    "v_top_high_risk_employees": reports.ACTION_LIST.without("list_position"),
}
ALL_VIEWS = KPI_VIEWS | EXECUTIVE_VIEWS

_HEADCOUNT_COLUMNS = ("employees", "total_employees")


def publish_views(
    warehouse: Warehouse, views: Mapping[str, reports.Report] = ALL_VIEWS
) -> None:
    """Create or replace ``views`` in the reporting schema, creating the schema if needed."""
    warehouse.publish(
        {name: report.view_definition() for name, report in views.items()}
    )


def publish_cube(warehouse: Warehouse) -> None:
    """Rebuild the dashboard cube table. Unlike a view, it is a point-in-time snapshot."""
    cube = attrition_cube(warehouse.read(FACT), warehouse.read(DIM_JOB))
    warehouse.replace(ATTRITION_CUBE, cube)


def union_kpi_views(warehouse: Warehouse) -> DataFrame:
    """Union all five KPI views for dashboards that need a single data source."""

    def normalize_view(view: str) -> DataFrame:
        df = warehouse.read_view(view)
        return df.selectExpr(
            f"{literal(view)} AS view_name",
            f"{_first_existing_column(df, 'department', 'over_time', 'tenure_band')} AS segment",
            f"{_first_existing_column(df, 'job_role')} AS job_role",
            f"{_first_existing_column(df, *_HEADCOUNT_COLUMNS)} AS employees",
            "attrition_yes",
            "attrition_rate_pct",
        )

    return reduce(DataFrame.union, map(normalize_view, KPI_VIEWS))


def view_coverage(warehouse: Warehouse, views: Iterable[str]) -> DataFrame:
    """Return each view's ``row_count`` and the number of ``employees`` it covers."""

    def compute_coverage(view: str) -> DataFrame:
        df = warehouse.read_view(view)
        headcount = _first_existing_column(df, *_HEADCOUNT_COLUMNS, otherwise="1")
        return df.selectExpr(
            f"{literal(view)} AS view_name",
            "count(*) AS row_count",
            f"coalesce(sum({headcount}), 0) AS employees",
        )

    return reduce(DataFrame.union, map(compute_coverage, views))


def _first_existing_column(
    df: DataFrame, *columns: str, otherwise: str = "NULL"
) -> str:
    return next((column for column in columns if column in df.columns), otherwise)


def read_executive_briefing(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Read the four post-load reports from their published views."""
    read = warehouse.read_view
    return {
        "executive_summary": read("v_executive_summary"),
        "top_department_roles": reports.top_department_roles(
            read("v_key_driver_department_role")
        ),
        "overtime_ranked": reports.rank_overtime_groups(read("v_key_driver_overtime")),
        "tenure_ranked": reports.rank_tenure_bands(read("v_key_driver_tenure_band")),
    }


def export_briefing(warehouse: Warehouse) -> str:
    """Write the briefing reports to a new warehouse folder and return its path."""
    briefings = VersionedFolder(warehouse.spark, f"{warehouse.root}/briefings")
    with briefings.next_version() as folder:
        writes = (
            partial(write_parquet, report, f"{folder}/{name}")
            for name, report in read_executive_briefing(warehouse).items()
        )
        run_concurrently(warehouse.spark, *writes)
    return folder
