"""Incremental merges of an extract into the star schema or a dimension, preserving existing keys.

Each merge writes a new version of its tables, so a failure leaves the previous version intact.
Merges are idempotent.
"""

from pyspark.sql import DataFrame

from stayscope.operators import dimensions, merges, screening
from stayscope.plans.refresh import LoadVerificationError, LoadCounts, store_load_report
from stayscope.schema import JOB_ATTRIBUTES
from stayscope.session import run_concurrently
from stayscope.sources.quarantine import write_partitioned_by_outcome
from stayscope.sources.scratch import materialized, working_folder
from stayscope.sources.versions import VersionedTable
from stayscope.sources.warehouse import (
    DIM_EMPLOYEE,
    DIM_JOB,
    FACT,
    MERGED_FACTS,
    QUARANTINE,
    Warehouse,
)


def merge_star(warehouse: Warehouse, extract: DataFrame) -> LoadCounts:
    """Atomically upsert an extract's valid rows into both dimensions and the fact table.

    Each row replaces the employee's latest fact, or is inserted if there is none. All other facts
    are preserved, including orphans with no matching employee or job. Invalid rows are quarantined.
    """
    spark = warehouse.spark
    base = warehouse.read_star()
    with working_folder(spark, "screened") as folder, warehouse.replacing(
        FACT.unit
    ) as pending:
        screened = write_partitioned_by_outcome(
            screening.with_rejection_reason(extract), folder
        )
        valid_df = screened.accepted

        def write_jobs() -> None:
            added = merges.unseen_jobs(
                base.job, dimensions.count_job_variants(valid_df), base.fact
            )
            pending.write(DIM_JOB, base.job.unionByName(added.drop("employees")))

        def write_employees() -> None:
            pending.write(
                DIM_EMPLOYEE, merges.merge_employees(base.employee, valid_df, base.fact)
            )

        run_concurrently(
            spark,
            write_jobs,
            write_employees,
            lambda: pending.write(QUARANTINE, screened.refused),
        )

        dim_job = pending.read(DIM_JOB)
        dim_employee = pending.read(DIM_EMPLOYEE)
        incoming_facts = merges.build_incoming_facts(
            base.fact, dim_job, dim_employee, valid_df
        )
        pending.write(MERGED_FACTS, incoming_facts)
        pending.write(FACT, incoming_facts)
        # Read before appending the unchanged facts, to avoid a join to separate them later.
        new_facts = pending.read(FACT)
        unchanged_facts = base.fact.join(
            pending.read(MERGED_FACTS), "snapshot_id", "left_anti"
        )
        pending.write(FACT, unchanged_facts, append=True)
        return store_load_report(pending, extract, new_facts)


def upsert_employees(
    dimension: VersionedTable, quarantine: VersionedTable, extract: DataFrame
) -> None:
    """Upsert an extract's valid rows into the employee dimension and quarantine the rest."""
    with working_folder(extract.sparkSession, "screened") as folder:
        screened = write_partitioned_by_outcome(
            screening.with_rejection_reason(extract), folder
        )
        quarantine.replace(screened.refused)
        dimension.replace(merges.merge_employees(dimension.read(), screened.accepted))


def append_jobs(dimension: VersionedTable, extract: DataFrame) -> DataFrame:
    """Append an extract's new jobs to the job dimension and return the inserted rows."""
    variants = dimensions.count_job_variants(
        screening.get_valid_rows(extract, JOB_ATTRIBUTES)
    )
    existing_jobs = dimension.read()
    new_jobs = materialized(merges.unseen_jobs(existing_jobs, variants))
    all_jobs = existing_jobs.unionByName(new_jobs.drop("employees"))
    if (
        not dimensions.with_job_keys(variants, all_jobs)
        .where("job_key IS NULL")
        .isEmpty()
    ):
        raise LoadVerificationError(
            "some loadable rows find no job in the extended dimension"
        )
    dimension.replace(all_jobs)
    return new_jobs
