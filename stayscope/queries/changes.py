"""Batch and streaming jobs over the change feed."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import history
from stayscope.plans.month_end import MonthEndArchive
from stayscope.plans.roster import Roster
from stayscope.sources.inputs import InputTables
from stayscope.sources.scratch import new_scratch_path
from stayscope.sources.versions import VersionedTable
from stayscope.streaming.alerts import HighRiskAlerts
from stayscope.streaming.feed import ChangeFeedJob, backfill
from stayscope.streaming.ingest import FactAppend, StagingIngest
from stayscope.streaming.kpis import DepartmentAttrition, WeeklyExits


def roster_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize a roster from the extract, upsert changes in quarterly batches, and return it."""
    tables = InputTables(spark, data_dir)
    roster = Roster(spark, new_scratch_path(spark, "roster"))
    roster.start(tables.extract)
    roster.catch_up(tables.changes)
    return roster.read()


def job_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist and return the periods during which each employee held each job."""
    periods = VersionedTable(spark, new_scratch_path(spark, "job-history"))
    periods.replace(history.build_job_periods(InputTables(spark, data_dir).changes))
    return periods.read()


def monthly_attrition_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly opening headcount, leavers and attrition rate per department."""
    tables = InputTables(spark, data_dir)
    return history.monthly_attrition(tables.extract, tables.changes)


def month_end_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close every month in the feed and return the reported and restated executive summaries."""
    tables = InputTables(spark, data_dir)
    archive = MonthEndArchive(spark, new_scratch_path(spark, "month-end"))
    archive.close(tables.extract, tables.changes)
    return archive.summaries()


def new_hire_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exits within 30, 90 and 180 days by monthly hire cohort and department."""
    tables = InputTables(spark, data_dir)
    return history.new_hire_retention(tables.extract, tables.changes)


def approx_changed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare record counts with approximate distinct employees to detect upstream resends."""
    return history.feed_volume(InputTables(spark, data_dir).changes)


def _run_backfill(job: ChangeFeedJob, data_dir: str) -> DataFrame:
    backfill(job, InputTables(job.spark, data_dir).changes)
    return job.result()


def stream_staging_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream each change into staging exactly once, and quarantine incomplete records."""
    return _run_backfill(
        StagingIngest(spark, new_scratch_path(spark, "staging-ingest")), data_dir
    )


def stream_fact_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the changes into dated fact rows, with keys from the existing dimensions."""
    tables = InputTables(spark, data_dir)
    job = FactAppend(
        spark, new_scratch_path(spark, "fact-append"), tables.job, tables.employee
    )
    return _run_backfill(job, data_dir)


def stream_attrition_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update attrition per department, using each employee's latest change."""
    return _run_backfill(
        DepartmentAttrition(spark, new_scratch_path(spark, "department-rates")),
        data_dir,
    )


def stream_weekly_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain streaming counts of total and late-reported exits by week and department."""
    return _run_backfill(
        WeeklyExits(spark, new_scratch_path(spark, "weekly-exits")), data_dir
    )


def stream_high_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert whenever a current employee enters the High risk bucket."""
    return _run_backfill(
        HighRiskAlerts(spark, new_scratch_path(spark, "alerts")), data_dir
    )
