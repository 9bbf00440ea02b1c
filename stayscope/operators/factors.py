"""Identify attributes and attribute combinations associated with attrition."""

from collections.abc import Sequence
from itertools import chain, combinations

from pyspark.sql import DataFrame

from stayscope.functions.expressions import literal, named_columns, explode_rows
from stayscope.functions.ratios import ATTRITION_RATE, safe_divide
from stayscope.functions.text import HAS_LEFT, HAS_OUTCOME, folded
from stayscope.operators.dimensions import denormalize
from stayscope.operators.grouping import (
    COUNT_TOTALS,
    roll_up_counts,
    count_leavers,
    group_by_with_empty_groups,
    with_overall_aggregates,
)
from stayscope.operators.labels import normalize_job_labels
from stayscope.operators.reports import MIN_GROUP_SIZE
from stayscope.schema import JOB_ATTRIBUTES, MEASURES, RATINGS, StarSchema
from stayscope.sources.scratch import materialized

PERSONAL_ATTRIBUTES = ("marital_status", "education", "stock_option_level", *RATINGS)
SCANNED_ATTRIBUTES = (*JOB_ATTRIBUTES, *PERSONAL_ATTRIBUTES)

# Attributes that a pattern can filter on, grouped by the stage in which they are cubed.
PATTERN_CUBE_STAGES = (
    ("business_travel", "department", "job_level", "over_time"),
    ("environment_satisfaction", "job_satisfaction"),
    ("stock_option_level", "work_life_balance"),
)
PATTERN_ATTRIBUTES = tuple(sorted(chain(*PATTERN_CUBE_STAGES)))


def attribute_counts(star: StarSchema) -> DataFrame:
    """Count employees and leavers per value of each scanned attribute, with ``overall`` totals.

    Each fact row is counted in two grouping sets (job attributes and personal attributes) rather
    than once per attribute. Only the aggregated counts are then unpivoted by attribute.
    """
    counts = (
        denormalize(star)
        .selectExpr(*SCANNED_ATTRIBUTES, f"{HAS_LEFT} AS has_left")
        .groupingSets([JOB_ATTRIBUTES, PERSONAL_ATTRIBUTES], *SCANNED_ATTRIBUTES)
        .agg(
            *named_columns(
                is_job="grouping(job_level) = 0",
                employees="count(*)",
                attrition_yes="count_if(has_left)",
            )
        )
    )
    unpivot_expr = explode_rows(
        {
            "attribute": literal(name),
            "attribute_value": f"CAST({folded(name)} AS string)",
            "applies": "is_job" if name in JOB_ATTRIBUTES else "NOT is_job",
        }
        for name in SCANNED_ATTRIBUTES
    )
    unpivoted_counts = counts.selectExpr(unpivot_expr, *COUNT_TOTALS).where("applies")
    return with_overall_aggregates(
        materialized(
            roll_up_counts(unpivoted_counts, ["attribute", "attribute_value"])
        ),
        employees=f"sum(employees) DIV {len(SCANNED_ATTRIBUTES)}",
        leavers=f"sum(attrition_yes) DIV {len(SCANNED_ATTRIBUTES)}",
    )


def attribute_lift(star: StarSchema, min_employees: int = MIN_GROUP_SIZE) -> DataFrame:
    """Compute each attribute value's attrition rate and its ``lift`` over the company-wide rate.

    Values with fewer than ``min_employees`` employees are excluded.
    """
    lift = "try_divide(attrition_yes / employees, overall.leavers / overall.employees)"
    return (
        attribute_counts(star)
        .where(f"employees >= {min_employees}")
        .selectExpr("* EXCEPT (overall)", ATTRITION_RATE, f"{lift} AS lift")
    )


def attribute_strength(star: StarSchema) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V (0 to 1) between each attribute and attrition."""
    # For a binary outcome, each attribute value contributes (y * N - n * Y)^2 / (n * Y * (N - Y)).
    deviation = "double(attrition_yes) * overall.employees - double(employees) * overall.leavers"
    denominator = (
        "double(employees) * overall.leavers * (overall.employees - overall.leavers)"
    )
    chi_square = f"IF(count(employees) > 1, sum(try_divide(pow({deviation}, 2), {denominator})), NULL)"
    return (
        group_by_with_empty_groups(
            attribute_counts(star), "attribute", SCANNED_ATTRIBUTES
        )
        .agg(
            *named_columns(
                value_count="count(employees)",
                chi_square=chi_square,
                facts="sum(employees)",
            )
        )
        .selectExpr(
            "* EXCEPT (facts)",
            "IF(chi_square > facts, 1D, sqrt(chi_square / facts)) AS cramers_v",
        )
    )


def compare_leavers_with_stayers(
    fact: DataFrame, measures: Sequence[str] = MEASURES
) -> DataFrame:
    """Compute each measure's mean for leavers and stayers and its correlation with attrition.

    A single scan computes each group's count, sum and variance. The point-biserial correlation
    is derived from these, using the between-group share of the total variation.
    """
    moments = explode_rows(
        {
            "column_name": literal(measure),
            "n": f"count({measure})",
            "total": f"sum({measure})",
            "variance": f"var_pop({measure})",
        }
        for measure in measures
    )
    group_stats = fact.sparkSession.sql(
        f"SELECT has_left, {moments} FROM {{facts}} GROUP BY has_left",
        facts=fact.where(HAS_OUTCOME).selectExpr(*measures, f"{HAS_LEFT} AS has_left"),
    )
    scaled_mean_diff = """double(CAST(leaver_total AS DECIMAL(19, 0)) * stayers
                    - CAST(stayer_total AS DECIMAL(19, 0)) * leavers)"""
    between_groups = f"try_divide({scaled_mean_diff}, sqrt(double(leavers) * stayers * (leavers + stayers)))"
    return (
        group_by_with_empty_groups(group_stats, "column_name", measures)
        .agg(
            *named_columns(
                leavers="sum(IF(has_left, n, 0))",
                stayers="sum(IF(NOT has_left, n, 0))",
                leaver_total="sum(total) FILTER (WHERE has_left)",
                stayer_total="sum(total) FILTER (WHERE NOT has_left)",
                within_sides="sum(n * variance)",
            )
        )
        .selectExpr("*", f"{between_groups} AS between_sides")
        .selectExpr(
            "column_name",
            "leavers",
            "stayers",
            f"{safe_divide('leaver_total', 'leavers')} AS leaver_mean",
            f"{safe_divide('stayer_total', 'stayers')} AS stayer_mean",
            "try_divide(between_sides, sqrt(pow(between_sides, 2) + within_sides)) AS correlation",
        )
    )


def high_attrition_patterns(
    fact: DataFrame,
    job: DataFrame,
    min_employees: int = MIN_GROUP_SIZE,
    min_share_pct: int = 1,
    min_lift_pct: int = 150,
) -> DataFrame:
    """Find combinations of up to eight conditions that meet the minimum support and attrition lift.

    A full cube would expand each fact row into 256 rows. Instead, the facts are aggregated once
    and the counts are cubed a few attributes at a time. Combinations below the minimum support
    are pruned between stages, since adding conditions can only reduce their support.
    """
    fact_attributes = [
        name for name in PATTERN_ATTRIBUTES if name not in JOB_ATTRIBUTES
    ]
    job_counts = count_leavers(fact, ["job_key", *fact_attributes])
    counts = materialized(
        roll_up_counts(
            job_counts.join(normalize_job_labels(job), "job_key"), PATTERN_ATTRIBUTES
        )
    )
    company_totals = counts.selectExpr(
        *(f"coalesce({total}, 0)" for total in COUNT_TOTALS.values())
    )
    total_employees, total_leavers = company_totals.first()
    min_support = max(min_employees, (min_share_pct * total_employees + 99) // 100)
    meets_min_lift = (
        f"CAST(attrition_yes AS DECIMAL(19, 0)) * {100 * total_employees}"
        f" >= CAST(employees AS DECIMAL(19, 0)) * {min_lift_pct * total_leavers}"
    )

    cubed_attributes: list[str] = []
    for stage in PATTERN_CUBE_STAGES:
        if cubed_attributes:
            support_expr = f"sum(employees) OVER (PARTITION BY {', '.join(cubed_attributes)}) AS reach"
            counts = counts.selectExpr("*", support_expr).where(
                f"reach >= {min_support}"
            )
        counts = _partial_cube(counts, stage)
        cubed_attributes += stage

    terms = ", ".join(f"'{name}=' || {name}" for name in PATTERN_ATTRIBUTES)
    return (
        counts.where(
            f"employees >= {min_support} AND attrition_yes > 0 AND {meets_min_lift}"
        )
        .selectExpr(
            f"concat_ws(';', {terms}) AS conditions",
            f"size(array_compact(array({terms}))) AS condition_count",
            *COUNT_TOTALS,
            ATTRITION_RATE,
        )
        .where("condition_count > 0")
    )


def _partial_cube(counts: DataFrame, cube_keys: Sequence[str]) -> DataFrame:
    """Add subtotals over ``cube_keys``; null in those columns then means "any value"."""
    fixed_keys = [name for name in PATTERN_ATTRIBUTES if name not in cube_keys]
    sets = [
        [*fixed_keys, *subset]
        for size in range(len(cube_keys) + 1)
        for subset in combinations(cube_keys, size)
    ]
    return counts.groupingSets(sets, *PATTERN_ATTRIBUTES).agg(
        *named_columns(**COUNT_TOTALS)
    )
