"""Individual steps for building and maintaining the star schema: dimensions, keys and merges."""

import logging

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import dimensions, merges, screening
from stayscope.plans import incremental
from stayscope.schema import EMPLOYEE_ATTRIBUTES, FACT_VALUES, JOB_ATTRIBUTES
from stayscope.sources.inputs import InputTables
from stayscope.sources.quarantine import write_partitioned_by_outcome
from stayscope.sources.scratch import new_scratch_path
from stayscope.sources.versions import VersionedTable
from stayscope.sources.warehouse import FACT

log = logging.getLogger(__name__)


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing fact table by its qualified name."""
    with InputTables(spark, data_dir).standing_warehouse("fact") as warehouse:
        return warehouse.read(FACT)


def dim_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job dimension from the extract's valid rows."""
    extract_df = InputTables(spark, data_dir).extract
    return dimensions.build_dim_job(
        screening.get_valid_rows(extract_df, JOB_ATTRIBUTES)
    )


def dim_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the employee dimension from the extract's valid rows and log the rejected row count."""
    validated_df = screening.with_rejection_reason(InputTables(spark, data_dir).extract)
    employees_df = validated_df.select(
        "employee_number", *EMPLOYEE_ATTRIBUTES, "reason"
    )
    outcomes = write_partitioned_by_outcome(
        employees_df, new_scratch_path(spark, "employees")
    )
    rejected_count = outcomes.refused.count()
    log.warning(
        "%d rows were not loadable; the reasons are in %s",
        rejected_count,
        outcomes.refused_path,
    )
    return dimensions.build_dim_employee(
        dimensions.with_employee_keys(outcomes.accepted)
    )


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a deterministic, gapless surrogate key to each employee number in the extract."""
    return dimensions.generate_surrogate_keys(InputTables(spark, data_dir).extract)


def fact_key_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build facts from the extract using existing dimension keys, and quarantine rejected rows."""
    tables = InputTables(spark, data_dir)
    keyed_df = dimensions.look_up_dimension_keys(
        tables.extract, tables.job, tables.employee
    )
    outcomes = write_partitioned_by_outcome(keyed_df, new_scratch_path(spark, "facts"))
    log.info("rows that did not become facts are kept in %s", outcomes.refused_path)
    return outcomes.accepted.selectExpr(
        "employee_number", "employee_key", "job_key", *FACT_VALUES
    )


def extract_warehouse_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-employee inserts, deletes and updates that a full refresh would apply."""
    tables = InputTables(spark, data_dir)
    return merges.diff_extract(tables.star, tables.extract)


def dim_employee_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the extract into a persisted copy of the employee dimension, preserving its keys."""
    tables = InputTables(spark, data_dir)
    folder = new_scratch_path(spark, "employee-merge")
    dimension = VersionedTable(spark, f"{folder}/dim_employee")
    dimension.replace(tables.employee)
    quarantine = VersionedTable(spark, f"{folder}/quarantine")
    incremental.upsert_employees(dimension, quarantine, tables.extract)
    return dimension.read()


def dim_job_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the extract's new jobs to a persisted copy of the job dimension and return them."""
    tables = InputTables(spark, data_dir)
    dimension = VersionedTable(spark, new_scratch_path(spark, "dim-job"))
    dimension.replace(tables.job)
    return incremental.append_jobs(dimension, tables.extract)
