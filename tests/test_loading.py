"""Tests for staging, full refreshes of the star schema, and load recovery."""

from decimal import Decimal

import pytest

from stayscope.operators import dimensions
from stayscope.plans import load, refresh, staging, views
from stayscope.plans.refresh import LoadVerificationError, LoadCounts, LoadRejectedError
from stayscope.schema import EMPLOYEE_COLUMNS
from stayscope.sources.warehouse import (
    AUDIT_FINDINGS,
    DIM_JOB,
    LOAD_REPORT,
    QUARANTINE,
    STAGING,
    Warehouse,
)
from tests.builders import (
    make_csv_lines,
    employee,
    make_df,
    make_small_company,
    make_star,
    write_export,
)
from tests.comparing import collect_sorted

DEPARTMENTS = [
    ("Engineering", 5, 2, Decimal("40.00")),
    ("People", 1, 0, Decimal("0.00")),
    ("Sales", 6, 1, Decimal("16.67")),
]
UNLOADABLE_ROWS = [
    employee(20),
    employee(20),
    employee(21),
    employee(21, age=None),
    employee(None, gender=None),
]


class SimulatedFailure(Exception):
    pass


def read_star_rows(warehouse: Warehouse) -> list[list[tuple]]:
    return [collect_sorted(df) for df in warehouse.read_star()]


def test_staging_is_created_empty_and_nullable_without_a_source(warehouse):
    assert not staging.load_staging_once(warehouse, "no_such_schema.no_such_table")

    staging_df = warehouse.read(STAGING)
    assert staging_df.isEmpty()
    assert tuple(staging_df.columns) == EMPLOYEE_COLUMNS
    assert all(field.nullable for field in staging_df.schema)


def test_staging_is_loaded_once_by_column_name(spark, warehouse):
    extract_df = make_df(spark, make_small_company() + UNLOADABLE_ROWS)
    extract_df.select(
        *sorted(extract_df.columns, reverse=True)
    ).createOrReplaceTempView("shuffled")
    staging.ensure_staging_table(warehouse)

    assert staging.load_staging_once(warehouse, "shuffled")
    staging.ensure_staging_table(warehouse)
    assert not staging.load_staging_once(warehouse, "shuffled")

    assert collect_sorted(warehouse.read(STAGING)) == collect_sorted(extract_df)


def test_refresh_quarantines_invalid_rows_with_reasons_and_reports_counts(
    spark, warehouse
):
    counts = refresh.refresh_star(
        warehouse, make_df(spark, make_small_company() + UNLOADABLE_ROWS)
    )

    assert counts == LoadCounts(jobs=6, employees=12, facts=12, quarantined=5)
    assert collect_sorted(
        warehouse.read(QUARANTINE).select("employee_number", "reason")
    ) == [
        (None, "null in employee_number,gender"),
        (20, "repeated employee_number"),
        (20, "repeated employee_number"),
        (21, "repeated employee_number"),
        (21, "repeated employee_number; null in age"),
    ]
    report_df = warehouse.read(LOAD_REPORT)
    distribution_df = report_df.where("audit = 'attrition_distribution'").drop("audit")
    assert collect_sorted(distribution_df) == [("No", 8), ("Unknown", 1), ("Yes", 3)]
    assert (
        collect_sorted(report_df.where("audit = 'violations'").select("row_count"))
        == [(0,)] * 6
    )
    assert warehouse.read(DIM_JOB).where("education_field IS NULL").count() == 2


def test_strict_load_reports_violated_constraints_and_leaves_star_unchanged(
    spark, warehouse
):
    refresh.copy_star(warehouse, make_star(spark, [employee(99)]))
    before = read_star_rows(warehouse)

    with pytest.raises(LoadRejectedError) as exc_info:
        refresh.refresh_star_strict(
            warehouse, make_df(spark, make_small_company() + UNLOADABLE_ROWS)
        )

    assert exc_info.value.bad_rows == 5
    assert exc_info.value.constraints == [
        "unique employee_number",
        "not null employee_number",
        "not null age",
        "not null gender",
    ]
    assert read_star_rows(warehouse) == before


def test_strict_load_stages_nothing_if_any_line_is_rejected(warehouse, tmp_path):
    exports = write_export(
        tmp_path, "all.csv", make_csv_lines([employee(1), employee(2, age="old")])
    )

    with pytest.raises(LoadRejectedError, match="CSV"):
        load.load_exports(warehouse, exports, strict=True)

    assert warehouse.read(STAGING).isEmpty()


def test_rejected_strict_load_preserves_staging_and_star_for_default_rerun(
    warehouse, tmp_path
):
    valid_exports = write_export(
        tmp_path / "good", "all.csv", make_csv_lines(make_small_company())
    )
    invalid_exports = write_export(
        tmp_path / "bad", "all.csv", make_csv_lines([employee(1), *UNLOADABLE_ROWS])
    )

    with pytest.raises(LoadRejectedError):
        load.load_exports(warehouse, invalid_exports, strict=True)
    assert warehouse.read(STAGING).isEmpty()
    counts = load.load_exports(warehouse, valid_exports)
    before = collect_sorted(warehouse.read(STAGING)), read_star_rows(warehouse)
    with pytest.raises(LoadRejectedError):
        load.load_exports(warehouse, invalid_exports, restage=True, strict=True)

    assert (
        collect_sorted(warehouse.read(STAGING)),
        read_star_rows(warehouse),
    ) == before
    assert (
        load.load_exports(warehouse, valid_exports)
        == counts
        == LoadCounts(6, 12, 12, 0)
    )


@pytest.mark.parametrize(
    ("builder", "complaint"),
    [("build_dim_job", "foreign_key"), ("build_fact", "were offered")],
)
def test_failed_verification_leaves_existing_tables_unchanged(
    spark, warehouse, monkeypatch, builder, complaint
):
    refresh.copy_star(warehouse, make_star(spark, [employee(99)]))
    before = read_star_rows(warehouse)
    original_builder = getattr(dimensions, builder)
    monkeypatch.setattr(
        dimensions, builder, lambda *dfs: original_builder(*dfs).where("job_key > 1")
    )

    with pytest.raises(LoadVerificationError, match=complaint):
        refresh.refresh_star(warehouse, make_df(spark, make_small_company()))

    assert read_star_rows(warehouse) == before
    assert (
        read_star_rows(Warehouse.open(spark, warehouse.root, warehouse.prefix))
        == before
    )


def test_load_recovers_from_failure_after_each_step(spark, tmp_path):
    exports = write_export(
        tmp_path / "exports",
        "all.csv",
        make_csv_lines(make_small_company() + UNLOADABLE_ROWS),
    )
    root = str(tmp_path / "warehouse")
    steps = (
        "import",
        "staging",
        "screening",
        "dimensions",
        "fact",
        "verification",
        "star",
    )

    for last_step in steps:

        def simulate_failure(step: str, last_step: str = last_step) -> None:
            if step == last_step:
                raise SimulatedFailure

        # A new prefix simulates a new session with no catalog entries from earlier runs.
        warehouse = Warehouse.open(spark, root, f"{last_step}_")
        with pytest.raises(SimulatedFailure):
            load.load_exports(warehouse, exports, after_step=simulate_failure)

    warehouse = Warehouse.open(spark, root, "finished_")
    assert load.load_exports(warehouse, exports) == LoadCounts(6, 12, 12, 5)
    assert (
        collect_sorted(warehouse.read_view("v_attrition_by_department")) == DEPARTMENTS
    )
    published_views = (
        spark.sql("SHOW VIEWS IN finished_rpt").where("NOT isTemporary").collect()
    )
    assert {view.viewName for view in published_views} == set(views.ALL_VIEWS)
    assert collect_sorted(warehouse.read(AUDIT_FINDINGS)) == [
        ("attrition_distribution", " No", 1),
        ("attrition_distribution", "No", 12),
        ("attrition_distribution", "Unknown", 1),
        ("attrition_distribution", "Yes", 3),
        ("duplicate_keys", "20", 2),
        ("duplicate_keys", "21", 2),
        ("null_scan", "department", 0),
        ("null_scan", "employee_number", 1),
        ("null_scan", "job_role", 0),
        ("null_scan", "monthly_income", 0),
        ("row_count", None, 17),
    ]


def test_dimension_key_lookup_reports_reason_for_unmatched_rows(spark):
    existing_star = make_star(
        spark, [employee(1, education_field=None), employee(2), employee(5)]
    )
    extract = [
        employee(1, education_field=" ", department=" x "),
        employee(2, job_level=9),
        employee(3),
        employee(4, job_level=9),
        employee(5, age=None),
    ]

    result_df = dimensions.look_up_dimension_keys(
        make_df(spark, extract), existing_star.job, existing_star.employee
    )

    assert collect_sorted(
        result_df.select("employee_number", "employee_key", "job_key", "reason")
    ) == [
        (1, 1, 1, None),
        (2, 2, None, "unknown job"),
        (3, None, 2, "unknown employee"),
        (4, None, None, "unknown employee; unknown job"),
        (5, 3, 2, "null in age"),
    ]
