"""Tests for risk and attrition edge cases that the sample data doesn't cover."""

from decimal import Decimal

import pytest

from stayscope.operators import breakdowns, factors, profiling, risk
from tests.builders import employee, make_df, make_star
from tests.comparing import collect_sorted


def make_employees(*groups: tuple[int, dict]) -> list[dict]:
    """Build sequentially numbered employees from (count, field overrides) pairs."""
    row_overrides = [overrides for count, overrides in groups for _ in range(count)]
    return [
        employee(number, **overrides)
        for number, overrides in enumerate(row_overrides, start=1)
    ]


@pytest.mark.parametrize("known", [2, 3])
def test_risk_rank_ignores_orphaned_fact_rows(spark, known):
    star = make_star(
        spark,
        make_employees(
            (1, {"over_time": "Yes"}), (2, {"job_satisfaction": 1}), (1, {})
        ),
    )
    star = star._replace(
        employee=star.employee.where(f"employee_number IN ({known}, 4)")
    )

    ranked = risk.rank_employees_by_risk(star).select(
        "employee_number", "risk_score", "risk_rank"
    )

    assert collect_sorted(ranked) == [(known, 20, 1), (4, 0, 2)]


def test_peer_median_is_exact_and_spans_departments(spark):
    at_risk = {"over_time": "Yes", "job_satisfaction": 1, "work_life_balance": 1}
    employees = [
        employee(1, monthly_income=100, department="Other", job_role="x "),
        employee(2, monthly_income=200, **at_risk),
        employee(3, monthly_income=70_001),
        employee(4, monthly_income=70_001, **at_risk),
        employee(5, monthly_income=1, attrition="Yes"),
        employee(6, monthly_income=1, job_level=1),
    ]

    gaps = risk.high_risk_pay_gaps(make_star(spark, employees))

    assert collect_sorted(gaps.drop("snapshot_id", "risk_score")) == [
        (2, 200, 4, 1, Decimal("35100.50"), Decimal("-34900.50")),
        (4, 70_001, 4, 2, Decimal("35100.50"), Decimal("34900.50")),
    ]


def test_adjusted_risk_ratio_removes_confounding_by_role(spark):
    def make_role_groups(
        name: str, over_time: str, leavers: int, stayers: int
    ) -> list[tuple[int, dict]]:
        job = {"job_role": name, "over_time": over_time}
        return [(leavers, job | {"attrition": "Yes"}), (stayers, job)]

    star = make_star(
        spark,
        make_employees(
            *make_role_groups("Rushed", "Yes", 10, 10),
            *make_role_groups("Rushed", "No", 1, 1),
            *make_role_groups("Calm", "Yes", 1, 9),
            *make_role_groups("Calm", "No", 2, 18),
        ),
    )

    (effect,) = breakdowns.overtime_effect(star.fact, star.job).collect()

    assert effect.crude_risk_ratio == pytest.approx((11 / 30) / (3 / 22))
    assert effect.adjusted_risk_ratio == pytest.approx(1)


def test_retention_stays_at_zero_once_everyone_has_left(spark):
    tenures = [(-1, "Yes"), (0, "No"), (0, "Yes"), (4, "Yes"), (9, "No")]
    employees = make_employees(
        *(
            (1, {"years_at_company": years, "attrition": attrition})
            for years, attrition in tenures
        )
    )
    star = make_star(spark, employees)

    curve = breakdowns.retention_curve(star.fact, star.job)

    assert collect_sorted(curve.select("years_at_company", "retained_share")) == [
        (0, 0.5),
        (4, 0),
        (9, 0),
    ]


def test_equal_incomes_share_a_decile(spark):
    star = make_star(
        spark, make_employees((7, {"monthly_income": 5}), (3, {"monthly_income": 6}))
    )

    deciles = breakdowns.attrition_by_income_decile(star.fact)

    assert collect_sorted(deciles.select("income_decile", "employees")) == [
        (1, 7),
        (8, 3),
    ]


def test_association_is_one_for_perfect_predictor_and_null_for_constant(spark):
    star = make_star(
        spark,
        make_employees((3, {"attrition": "Yes", "stock_option_level": 0}), (4, {})),
    )

    strength = {
        row.attribute: row for row in factors.attribute_strength(star).collect()
    }
    correlations = factors.compare_leavers_with_stayers(star.fact).select(
        "column_name", "correlation"
    )

    assert strength["stock_option_level"][1:] == pytest.approx((2, 7, 1))
    assert strength["department"][1:] == (1, None, None)
    assert collect_sorted(correlations.dropna()) == [("stock_option_level", -1)]


def test_zero_attrition_produces_no_patterns_and_null_metrics(spark):
    star = make_star(spark, make_employees((20, {}), (20, {"over_time": "Yes"})))

    assert factors.high_attrition_patterns(star.fact, star.job).isEmpty()
    assert collect_sorted(factors.attribute_lift(star).select("lift").distinct()) == [
        (None,)
    ]
    assert collect_sorted(
        factors.attribute_strength(star).select("cramers_v").distinct()
    ) == [(None,)]


def test_pattern_lift_threshold_is_inclusive(spark):
    overtime = {"over_time": "Yes"}
    leaver = {"attrition": "Yes"}
    star = make_star(
        spark,
        make_employees((3, overtime | leaver), (12, overtime), (1, leaver), (14, {})),
    )

    patterns = factors.high_attrition_patterns(star.fact, star.job)

    assert patterns.count() == 2**7
    assert collect_sorted(patterns.where("condition_count = 1")) == [
        ("over_time=yes", 1, 15, 3, 20)
    ]


def test_duplicate_conflicts_ignore_whitespace_and_case_but_not_nulls(spark):
    input_rows = [
        employee(1, department="Sales", education_field=None),
        employee(1, department=" SALES ", education_field=" "),
        employee(2),
        employee(2, standard_hours=None, age=40),
        employee(None),
        employee(None),
    ]

    conflicts = profiling.find_duplicate_conflicts(make_df(spark, input_rows))

    assert collect_sorted(conflicts) == [(1, 2, 1, ""), (2, 2, 2, "age,standard_hours")]
