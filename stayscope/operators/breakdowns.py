"""Detailed attrition breakdowns that extend the standard reports.

Each analysis first aggregates the fact table to counts per job key and a few small integer
columns, then works on those counts.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.functions.ratios import ATTRITION_RATE, safe_divide, wilson_interval
from stayscope.functions.tenure import IS_NEW_HIRE, tenure_band
from stayscope.functions.text import HAS_LEFT
from stayscope.operators.grouping import (
    COUNT_TOTALS,
    roll_up_counts,
    count_leavers,
    with_overall_aggregates,
)
from stayscope.operators.labels import normalize_job_labels, restore_display_labels
from stayscope.operators.numbering import with_running_totals
from stayscope.sources.scratch import materialized

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def attrition_cube(fact: DataFrame, job: DataFrame) -> DataFrame:
    """Compute attrition and mean income over a cube of department, role, overtime and tenure band.

    A null label marks a subtotal over that dimension; the labels themselves are never null.
    """
    labels = ["department", "job_role", "over_time"]
    banded = fact.selectExpr("*", f"{tenure_band()} AS tenure_band")
    cube = (
        count_leavers(banded, ["job_key", "tenure_band"], payroll="sum(monthly_income)")
        .join(normalize_job_labels(job), "job_key")
        .cube(*labels, "tenure_band")
        .agg(*named_columns(**COUNT_TOTALS, payroll="sum(payroll)"))
    )
    return restore_display_labels(cube, labels, job).selectExpr(
        "* EXCEPT (payroll)",
        ATTRITION_RATE,
        f"{safe_divide('payroll', 'employees')} AS avg_monthly_income",
    )


def rate_intervals(
    fact: DataFrame, job: DataFrame, labels: Sequence[str] = ("department", "job_role")
) -> DataFrame:
    """Compute each group's 95% confidence interval and compare it with the overall attrition rate."""
    groups = roll_up_counts(
        count_leavers(fact, ["job_key"]).join(normalize_job_labels(job), "job_key"),
        labels,
    )
    lower, upper = wilson_interval("attrition_yes", "employees")
    verdict_expr = """CASE
        WHEN lower_share > overall.share THEN 'above'
        WHEN upper_share < overall.share THEN 'below'
        ELSE 'unclear'
    END"""
    classified = (
        with_overall_aggregates(groups, share="sum(attrition_yes) / sum(employees)")
        .selectExpr("*", f"{lower} AS lower_share", f"{upper} AS upper_share")
        .selectExpr("* EXCEPT (overall)", f"{verdict_expr} AS verdict")
    )
    return restore_display_labels(classified, labels, job)


def overtime_effect(fact: DataFrame, job: DataFrame) -> DataFrame:
    """Compute the attrition risk ratio of overtime versus no overtime for each department.

    The crude ratio pools all employees. The adjusted (Mantel-Haenszel) ratio is stratified by
    job role, job level and new-hire status.
    """

    def sum_by_overtime(flag: str, column: str) -> str:
        return f"sum(IF(over_time = '{flag}', {column}, 0))"

    flagged = fact.selectExpr("*", f"{IS_NEW_HIRE} AS is_new_hire")
    strata = (
        count_leavers(flagged, ["job_key", "is_new_hire"])
        .join(normalize_job_labels(job).where("over_time IN ('yes', 'no')"), "job_key")
        .groupBy("department", "job_role", "job_level", "is_new_hire")
        .agg(
            *named_columns(
                exposed=sum_by_overtime("yes", "employees"),
                exposed_leavers=sum_by_overtime("yes", "attrition_yes"),
                others=sum_by_overtime("no", "employees"),
                other_leavers=sum_by_overtime("no", "attrition_yes"),
            )
        )
    )
    effects = strata.groupBy("department").agg(
        *named_columns(
            overtime_employees="sum(exposed)",
            other_employees="sum(others)",
            crude_risk_ratio="""try_divide(try_divide(sum(exposed_leavers), sum(exposed)),
                                           try_divide(sum(other_leavers), sum(others)))""",
            adjusted_risk_ratio="""try_divide(sum(others / (exposed + others) * exposed_leavers),
                                              sum(exposed / (exposed + others) * other_leavers))""",
        )
    )
    return restore_display_labels(effects, ["department"], job)


def attrition_by_income_decile(fact: DataFrame) -> DataFrame:
    """Compute attrition per income decile. Equal incomes fall in the same decile.

    The deciles are exact. They come from a running total over the distinct incomes, which avoids
    sorting the fact table.
    """
    income_counts = materialized(count_leavers(fact, ["monthly_income"]))
    binned = with_running_totals(
        income_counts, "employees", "monthly_income", bits=32
    ).selectExpr("*", "CAST(1 + 10 * total_before DIV total AS int) AS income_decile")
    income_bounds = {
        "min_income": "min(monthly_income)",
        "max_income": "max(monthly_income)",
    }
    return roll_up_counts(binned, ["income_decile"], **income_bounds).selectExpr(
        "income_decile", *income_bounds, *COUNT_TOTALS, ATTRITION_RATE
    )


def retention_curve(
    fact: DataFrame, job: DataFrame, label: str = "over_time"
) -> DataFrame:
    """Estimate the share of hires retained per job label and tenure year at current attrition rates.

    The cumulative product is computed as a sum of logarithms, over one row per year of tenure.
    """
    job_counts = count_leavers(
        fact.where("years_at_company >= 0"), ["job_key", "years_at_company"]
    )
    tenure_counts = roll_up_counts(
        job_counts.join(normalize_job_labels(job), "job_key"),
        [label, "years_at_company"],
    )
    window = f"OVER (PARTITION BY {label} ORDER BY years_at_company ROWS UNBOUNDED PRECEDING)"
    retained = f"""IF(bool_or(attrition_yes = employees) {window}, 0D,
                      exp(sum(log1p(-attrition_yes / employees)) {window}))"""
    return restore_display_labels(
        tenure_counts.selectExpr("*", f"{retained} AS retained_share"), [label], job
    )


def income_percentiles(fact: DataFrame, job: DataFrame) -> DataFrame:
    """Approximate the 10th, 50th and 90th income percentiles by department and attrition status.

    Tasks shuffle mergeable quantile sketches instead of raw incomes, so large departments cause no skew.
    """
    percentiles = f"approx_percentile(monthly_income, array(0.1, 0.5, 0.9), {PERCENTILE_ACCURACY})"
    groups = (
        fact.join(normalize_job_labels(job), "job_key")
        .groupBy("department", *named_columns(has_left=HAS_LEFT))
        .agg(*named_columns(employees="count(*)", incomes=percentiles))
    )
    return restore_display_labels(groups, ["department"], job).selectExpr(
        "* EXCEPT (incomes)",
        "incomes[0] AS p10_income",
        "incomes[1] AS p50_income",
        "incomes[2] AS p90_income",
    )
