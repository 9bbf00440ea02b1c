"""Build the employee and job dimensions and the fact table from an extract's valid rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope import schema
from stayscope.functions.expressions import map_columns, named_columns
from stayscope.functions.text import cleaned, folded
from stayscope.operators.joins import lookup_join, join_employee_dimension
from stayscope.operators.labels import restore_display_labels
from stayscope.operators.numbering import (
    add_row_number_by_file_order,
    add_row_number_by_hash,
    add_row_number_by_key,
)
from stayscope.operators.screening import rejection_reason_expr
from stayscope.schema import (
    EMPLOYEE_COLUMNS,
    JOB_ATTRIBUTES,
    JOB_LABELS,
    REQUIRED_COLUMNS,
)
from stayscope.sources.scratch import materialized

DENORMALIZED_COLUMNS = (
    "snapshot_id",
    "employee_key",
    "job_key",
    "employee_number",
    *schema.EMPLOYEE_ATTRIBUTES,
    *JOB_ATTRIBUTES,
    *schema.FACT_VALUES,
)


def generate_surrogate_keys(
    df: DataFrame, natural_key: str = "employee_number", name: str = "employee_key"
) -> DataFrame:
    """Generate gapless, deterministic surrogate keys by ranking the distinct natural keys."""
    keys = df.select(natural_key).where(f"{natural_key} IS NOT NULL").distinct()
    return add_row_number_by_key(keys, name, natural_key)


def with_employee_keys(valid_rows: DataFrame) -> DataFrame:
    """Clean valid rows read from storage and assign each an ``employee_key``.

    The employee dimension and the fact table are both projections of the result, so their keys
    are consistent without a join.
    """
    keyed_rows = add_row_number_by_file_order(valid_rows, "employee_key")
    return keyed_rows.selectExpr(*map_columns(cleaned, keyed_rows.columns))


def build_dim_employee(keyed_rows: DataFrame) -> DataFrame:
    """Build one dimension row per employee from the output of ``with_employee_keys``."""
    return keyed_rows.selectExpr(*schema.DIM_EMPLOYEE_COLUMNS)


def count_job_variants(valid_rows: DataFrame) -> DataFrame:
    """Count ``employees`` per case-sensitive variant of each cleaned job; materialize the result."""
    jobs = valid_rows.selectExpr(*map_columns(cleaned, JOB_ATTRIBUTES))
    return materialized(
        jobs.groupBy(*JOB_ATTRIBUTES).agg(*named_columns(employees="count(*)"))
    )


def deduplicate_jobs(job_variants: DataFrame) -> DataFrame:
    """Merge the output of ``count_job_variants`` into one row per job, with case-folded labels."""
    return (
        job_variants.selectExpr(*map_columns(folded, JOB_ATTRIBUTES), "employees")
        .groupBy(*JOB_ATTRIBUTES)
        .agg(*named_columns(employees="sum(employees)"))
    )


def build_dim_job(valid_rows: DataFrame) -> DataFrame:
    """Build one dimension row per job, ignoring case, with labels spelled consistently."""
    job_variants = count_job_variants(valid_rows)
    jobs = add_row_number_by_hash(
        deduplicate_jobs(job_variants), "job_key", JOB_ATTRIBUTES
    )
    return restore_display_labels(jobs, JOB_LABELS, job_variants).selectExpr(
        *schema.DIM_JOB_COLUMNS
    )


def with_job_keys(rows: DataFrame, job: DataFrame) -> DataFrame:
    """Add the smallest matching ``job_key`` to each cleaned row, or null if no job matches.

    The join is null-safe on the optional attribute. Otherwise, employees with no field of study
    would never match a job.
    """
    job_lookup = job.groupBy(
        *named_columns(**{f"known_{name}": folded(name) for name in JOB_ATTRIBUTES})
    ).agg(*named_columns(job_key="min(job_key)"))
    join_condition = " AND ".join(
        f"{folded(name)} {'=' if name in REQUIRED_COLUMNS else '<=>'} known_{name}"
        for name in JOB_ATTRIBUTES
    )
    return rows.join(job_lookup, F.expr(join_condition), "left").selectExpr(
        *rows.columns, "job_key"
    )


def build_fact(keyed_rows: DataFrame, job: DataFrame) -> DataFrame:
    """Build one fact row per employee from the output of ``with_employee_keys``."""
    return with_job_keys(keyed_rows, job).selectExpr(
        "employee_key AS snapshot_id", "employee_key", "job_key", *schema.FACT_VALUES
    )


def look_up_dimension_keys(
    extract: DataFrame, job: DataFrame, employee: DataFrame
) -> DataFrame:
    """Clean every extract row and look up its keys in the existing dimensions.

    ``reason`` explains why a row cannot be loaded as a fact, and is null for valid rows. Counts
    and keys are first combined per employee number, so the wide rows are shuffled at most once.
    """
    employee_lookup = (
        extract.groupBy("employee_number")
        .agg(*named_columns(occurrences="count(*)"))
        .join(
            employee.select("employee_number", "employee_key"),
            "employee_number",
            "left",
        )
    )
    cleaned_rows = extract.selectExpr(*map_columns(cleaned, EMPLOYEE_COLUMNS))
    rows = lookup_join(cleaned_rows, employee_lookup, ["employee_number"], "left")
    unmatched_reason = """CASE
        WHEN employee_key IS NULL AND job_key IS NULL THEN 'unknown employee; unknown job'
        WHEN employee_key IS NULL THEN 'unknown employee'
        WHEN job_key IS NULL THEN 'unknown job'
    END"""
    return with_job_keys(rows, job).selectExpr(
        *EMPLOYEE_COLUMNS,
        "employee_key",
        "job_key",
        f"coalesce({rejection_reason_expr('occurrences > 1')}, {unmatched_reason}) AS reason",
    )


def denormalize(star: schema.StarSchema, one_fact_each: bool = False) -> DataFrame:
    """Inner join the fact table to both dimensions to add their attributes.

    Set ``one_fact_each`` to skip skew detection when each employee is known to have one fact row.
    """
    fact, job, employee = star
    employee_facts = (
        fact.join(employee, "employee_key")
        if one_fact_each
        else join_employee_dimension(fact, employee)
    )
    return employee_facts.join(job, "job_key").selectExpr(*DENORMALIZED_COLUMNS)
