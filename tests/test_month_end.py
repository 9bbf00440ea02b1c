"""Tests for month-end close, new-hire retention and data drift."""

from datetime import date, datetime

import pytest

from stayscope.operators import drift, history
from stayscope.plans.month_end import MonthEndArchive
from tests.builders import CHANGE_SCHEMA, make_change, employee, make_df, make_star
from tests.comparing import collect_sorted
from tests.observing import rows_moved

JANUARY, FEBRUARY, APRIL = (date(2025, month, 1) for month in (1, 2, 4))
EXTRACT = [employee(1), employee(2), employee(3), employee(3)]
CHANGES = [
    make_change(1, 1, "2025-01-31T23:59:59", attrition="Yes"),
    make_change(2, 9, "2025-02-01"),
    make_change(3, 9, "2025-04-10", age=None),
]
LATE_ARRIVING_EXIT = make_change(
    4, 2, "2025-01-15", attrition="Yes", entered_at=datetime(2025, 3, 1)
)


def read_headcounts(archive: MonthEndArchive, basis: str) -> list[tuple]:
    summaries = archive.summaries().where(f"basis = '{basis}'")
    return collect_sorted(
        summaries.select(
            "month_start", "total_employees", "attrition_yes", "incomplete_employees"
        )
    )


def test_late_records_change_restated_but_not_reported_figures(spark, tmp_path):
    extract = make_df(spark, EXTRACT)
    on_time_changes = make_df(spark, CHANGES, CHANGE_SCHEMA)
    all_changes = make_df(spark, [*CHANGES, LATE_ARRIVING_EXIT], CHANGE_SCHEMA)
    incremental, backfill = (
        MonthEndArchive(spark, str(tmp_path / name)) for name in ("a", "b")
    )

    assert incremental.close(extract, on_time_changes, through=JANUARY) == [JANUARY]
    assert incremental.close(extract, on_time_changes, through=FEBRUARY) == [FEBRUARY]
    assert incremental.close(extract, all_changes) == [APRIL]
    assert incremental.close(extract, all_changes) == []
    backfill.close(extract, all_changes)

    assert read_headcounts(incremental, "reported") == [
        (JANUARY, 2, 1, 0),
        (FEBRUARY, 3, 1, 0),
        (APRIL, 2, 2, 1),
    ]
    assert read_headcounts(incremental, "restated") == [
        (JANUARY, 2, 2, 0),
        (FEBRUARY, 3, 2, 0),
        (APRIL, 2, 2, 1),
    ]
    assert collect_sorted(incremental.summaries()) == collect_sorted(
        backfill.summaries()
    )
    assert [
        row.asDict() for row in sorted(incremental.snapshot(JANUARY).collect())
    ] == [
        {
            column: value
            for column, value in CHANGES[0].items()
            if column != "entered_at"
        },
        employee(2) | {"change_id": None, "effective_at": None},
    ]
    assert collect_sorted(incremental.snapshot(APRIL)) == collect_sorted(
        backfill.snapshot(APRIL)
    )
    with pytest.raises(LookupError):
        incremental.snapshot(date(2025, 3, 1))


def test_close_shuffles_each_record_once_per_basis_without_sorting_snapshots(
    spark, tmp_path
):
    num_employees = 1200
    extract = make_df(spark, [employee(n) for n in range(num_employees)])
    changes = make_df(
        spark,
        [make_change(n, n, f"2025-{n % 12 + 1:02}-15") for n in range(num_employees)],
        CHANGE_SCHEMA,
    )
    archive = MonthEndArchive(spark, str(tmp_path))
    num_records = 2 * num_employees

    with rows_moved(spark) as metrics:
        months = archive.close(extract, changes)

    assert [archive.snapshot(month).count() for month in months] == [num_employees] * 12
    assert metrics.shuffled < 2.5 * num_records
    assert metrics.buffered < 1.1 * num_records


def test_skewed_employee_records_are_reduced_before_shuffle(spark, tmp_path):
    rows_per_key = 4000
    extract = make_df(spark, [employee(1), employee(2), *[employee(3)] * rows_per_key])
    updates = [make_change(n, 1, "2025-02-01", age=n) for n in range(rows_per_key)]
    duplicates = [make_change(rows_per_key, 2, "2025-01-10", age=7)] * rows_per_key
    archive = MonthEndArchive(spark, str(tmp_path))

    with rows_moved(spark) as metrics:
        archive.close(extract, make_df(spark, [*updates, *duplicates], CHANGE_SCHEMA))

    def read_ages(month: date) -> list[tuple]:
        return collect_sorted(archive.snapshot(month).select("employee_number", "age"))

    assert (read_ages(JANUARY), read_ages(FEBRUARY)) == (
        [(1, 3), (2, 7)],
        [(1, rows_per_key - 1), (2, 7)],
    )
    assert metrics.shuffled < rows_per_key / 4


def test_snapshot_preserves_values_byte_for_byte(spark, tmp_path):
    # Synthetic labels with control characters. The "broken" row deliberately gets invalid UTF-8.
    labels = [
        None,
        "",
        " ",
        "\x1e",
        "\x1f",
        "a\x1fb\x1e",
        "\x00\n\\,'",
        "\u00e9\U0001f600",
        "broken",
    ]
    employees = [
        employee(
            n,
            education_field=label,
            age=-(2**31),
            daily_rate=2**31 - 1,
            standard_hours=None,
        )
        for n, label in enumerate(labels)
    ]
    extract = make_df(spark, employees).selectExpr(
        "* EXCEPT (over_time)",
        "IF(education_field = 'broken', string(X'C3FF'), '') AS over_time",
    )
    archive = MonthEndArchive(spark, str(tmp_path))

    archive.close(
        extract,
        make_df(spark, [make_change(1, 99, "2025-01-05", age=None)], CHANGE_SCHEMA),
    )

    select_exprs = [*extract.columns[:-1], "hex(over_time)"]
    assert collect_sorted(
        archive.snapshot(JANUARY).selectExpr(*select_exprs)
    ) == collect_sorted(extract.selectExpr(*select_exprs))


def test_retention_horizon_is_end_inclusive_and_requires_feed_coverage(spark):
    changes = [
        make_change(1, 10, "2025-03-01"),
        make_change(2, 10, "2025-03-31", attrition="Yes"),
        make_change(3, 11, "2025-03-01"),
        make_change(4, 11, "2025-03-31T00:00:01", attrition="Yes"),
        make_change(5, 12, "2025-03-02", attrition="Yes"),
        make_change(6, 3, "2025-03-01"),
    ]

    retention_df = history.new_hire_retention(
        make_df(spark, EXTRACT), make_df(spark, changes, CHANGE_SCHEMA)
    )

    assert collect_sorted(retention_df) == [(date(2025, 3, 1), "x", 30, 2, 1, 50)]


def test_equal_distributions_have_no_drift_regardless_of_row_count(spark):
    def make_employees(count: int) -> list[dict]:
        return [employee(n, age=n % 7, department=f"D{n % 3}") for n in range(count)]

    drift_df = drift.compute_column_drift(
        make_star(spark, make_employees(21)), make_df(spark, make_employees(63))
    )

    assert collect_sorted(drift_df.drop("column_name")) == [(21, 63, 0, 0.0)] * 32
