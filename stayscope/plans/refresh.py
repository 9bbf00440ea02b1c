"""Full refresh of the star schema from an extract.

The new tables are written and verified alongside the old ones, then swapped in atomically. Even if
a refresh fails or is interrupted, readers see either the complete old version or the new one.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from stayscope.operators import audits, constraints, dimensions, screening
from stayscope.schema import StarSchema
from stayscope.session import run_concurrently
from stayscope.sources.quarantine import write_partitioned_by_outcome
from stayscope.sources.scratch import working_folder
from stayscope.sources.warehouse import (
    DIM_EMPLOYEE,
    DIM_JOB,
    FACT,
    LOAD_REPORT,
    QUARANTINE,
    STAR_TABLES,
    PendingVersion,
    Warehouse,
)

log = logging.getLogger(__name__)

StepListener = Callable[[str], None]

_COUNTED_TABLES = (DIM_JOB, DIM_EMPLOYEE, FACT, QUARANTINE)
_NEW_FACTS = "new_facts"


@dataclass(frozen=True)
class LoadCounts:
    """Row counts of the tables written by a load."""

    jobs: int
    employees: int
    facts: int
    quarantined: int


class LoadRejectedError(Exception):
    """The input rows violate warehouse constraints. The warehouse was left unchanged."""

    def __init__(self, bad_rows: int, violations: list[str]):
        super().__init__(
            f"{bad_rows} rows break these constraints: {', '.join(violations)}"
        )
        self.bad_rows = bad_rows
        self.constraints = violations


class LoadVerificationError(Exception):
    """Newly written tables failed verification and were not committed."""


def log_step(step: str) -> None:
    log.info("finished step: %s", step)


def refresh_star(
    warehouse: Warehouse, extract: DataFrame, after_step: StepListener = log_step
) -> LoadCounts:
    """Rebuild both dimensions and the fact table, and quarantine invalid rows.

    The extract is validated once and written to a scratch table. Later steps read only the columns
    they need from it, and the employee rows are not shuffled again.

    ``after_step`` is called after each step: 'screening', 'dimensions', 'fact' and 'verification'.
    """
    spark = warehouse.spark
    with working_folder(spark, "screened") as folder, warehouse.replacing(
        FACT.unit
    ) as pending:
        screened = write_partitioned_by_outcome(
            screening.with_rejection_reason(extract), folder
        )
        after_step("screening")

        keyed_df = dimensions.with_employee_keys(screened.accepted)
        run_concurrently(
            spark,
            lambda: pending.write(DIM_JOB, dimensions.build_dim_job(screened.accepted)),
            lambda: pending.write(
                DIM_EMPLOYEE, dimensions.build_dim_employee(keyed_df)
            ),
            lambda: pending.write(QUARANTINE, screened.refused),
        )
        after_step("dimensions")

        pending.write(FACT, dimensions.build_fact(keyed_df, pending.read(DIM_JOB)))
        after_step("fact")

        counts = store_load_report(pending, extract, pending.read(FACT))
        if counts.facts != counts.employees:
            raise LoadVerificationError(
                f"every employee should have one fact, but stored were {counts}"
            )
        after_step("verification")
    log.info("stored %s", counts)
    return counts


def require_valid_rows(extract: DataFrame) -> None:
    """Raise ``LoadRejectedError`` if the extract contains any invalid rows."""
    bad_rows, violations = screening.summarize_constraint_violations(extract).first()
    if bad_rows:
        raise LoadRejectedError(bad_rows, violations)


def refresh_star_strict(warehouse: Warehouse, extract: DataFrame) -> LoadCounts:
    """Rebuild the star schema, rejecting the entire extract if any row is invalid."""
    require_valid_rows(extract)
    return refresh_star(warehouse, extract)


def copy_star(warehouse: Warehouse, star: StarSchema) -> None:
    """Copy an externally built star schema into the warehouse as is, preserving its keys."""
    with warehouse.replacing(FACT.unit) as pending:
        tables = star._asdict().items()
        writes = (partial(pending.write, STAR_TABLES[role], df) for role, df in tables)
        run_concurrently(warehouse.spark, *writes)


def store_load_report(
    pending: PendingVersion, extract: DataFrame, new_facts: DataFrame
) -> LoadCounts:
    """Write the load report, then verify key uniqueness and the foreign keys of ``new_facts``.

    Row counts must also reconcile: every extract row must be in ``new_facts`` or quarantined.
    """
    tables = {table.name: pending.read(table) for table in _COUNTED_TABLES}
    keys = constraints.star_keys(FACT.name, DIM_JOB.name, DIM_EMPLOYEE.name)
    keys = [key._replace(used_by=_NEW_FACTS) if key.used_by else key for key in keys]
    constraint_name_expr = "concat(check_name, ' ', table_name, '.', column_name)"
    key_checks = (
        constraints.check_keys(tables | {_NEW_FACTS: new_facts}, keys, with_sizes=True)
        .where("check_name != 'size' OR column_name != 'employee_number'")
        .selectExpr(
            "IF(check_name = 'size', 'row_count', 'violations') AS audit",
            f"IF(check_name = 'size', table_name, {constraint_name_expr}) AS item",
            "violations AS row_count",
        )
    )
    others = {
        "offered": extract,
        _NEW_FACTS: new_facts,
        QUARANTINE.name: tables[QUARANTINE.name],
    }
    sizes = audits.as_findings("row_count", audits.table_counts(others))
    label_counts = audits.label_counts(tables[FACT.name], "attrition")
    pending.write(
        LOAD_REPORT,
        key_checks.union(sizes).union(
            audits.as_findings("attrition_distribution", label_counts)
        ),
    )

    checks = (
        pending.read(LOAD_REPORT)
        .where("audit IN ('row_count', 'violations')")
        .collect()
    )
    violations = {
        item: count for audit, item, count in checks if audit == "violations" and count
    }
    row_counts = {item: count for audit, item, count in checks if audit == "row_count"}
    counts = LoadCounts(*(row_counts[table.name] for table in _COUNTED_TABLES))
    if violations:
        raise LoadVerificationError(f"the new tables break constraints: {violations}")
    if row_counts[_NEW_FACTS] + counts.quarantined != row_counts["offered"]:
        raise LoadVerificationError(
            f"{row_counts['offered']} rows were offered, but stored were {counts}"
        )
    return counts
