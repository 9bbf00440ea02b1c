"""Tests for job periods and monthly attrition rates, using timelines small enough to verify by hand."""

from datetime import date, datetime

from stayscope.operators import history
from tests.builders import CHANGE_SCHEMA, make_change, employee, make_df
from tests.comparing import collect_sorted


def test_job_periods_merge_only_consecutive_identical_jobs(spark):
    changes = [
        make_change(1, 1, "2025-01-01", department="Sales"),
        make_change(2, 1, "2025-02-01", department=" SALES ", monthly_income=9),
        make_change(4, 1, "2025-03-01", department=None),
        make_change(3, 1, "2025-03-01", department="Overruled"),
        make_change(5, 1, "2025-04-01", department=None),
        make_change(6, 1, "2025-05-01", department="Sales"),
        make_change(6, 1, "2025-05-01", department="Sales"),
        make_change(7, 1, None, department="Undated"),
    ]

    periods_df = history.build_job_periods(make_df(spark, changes, CHANGE_SCHEMA))

    assert collect_sorted(
        periods_df.select("valid_from", "valid_to", "department")
    ) == [
        (datetime(2025, 1, 1), datetime(2025, 3, 1), "sales"),
        (datetime(2025, 3, 1), datetime(2025, 5, 1), None),
        (datetime(2025, 5, 1), None, "sales"),
    ]


def test_monthly_attrition_attributes_leavers_to_department_at_month_start(spark):
    extract = [
        employee(1, department="A"),
        employee(2, department="A"),
        employee(3),
        employee(3),
    ]
    changes = [
        make_change(1, 1, "2025-01-10", department="B", attrition="Yes"),
        make_change(2, 4, "2025-01-01", department="B"),
        make_change(3, 2, "2025-03-05", department="A", attrition="Yes"),
        make_change(4, 2, "2025-03-20", department="B"),
        make_change(5, 4, "2025-04-01", department="B", attrition="Yes"),
    ]

    trend_df = history.monthly_attrition(
        make_df(spark, extract), make_df(spark, changes, CHANGE_SCHEMA)
    )

    assert collect_sorted(trend_df) == [
        (date(2025, 1, 1), "a", 2, 1, 50),
        (date(2025, 3, 1), "a", 1, 0, 0),
        (date(2025, 3, 1), "b", 1, 0, 0),
        (date(2025, 4, 1), "b", 2, 1, 50),
    ]
