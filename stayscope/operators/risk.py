"""Attrition risk analysis: scoring, segmentation, fairness checks and backtesting."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame

from stayscope.functions.expressions import (
    map_columns,
    literal,
    named_columns,
    explode_rows,
)
from stayscope.functions.ratios import percent, safe_divide
from stayscope.functions.risk import (
    ACTION_RULES,
    HIGH_RISK_THRESHOLD,
    REMEDIABLE_RULES,
    SEGMENT_RULES,
    Rule,
    risk_bucket,
    risk_reasons,
    risk_score,
)
from stayscope.functions.text import HAS_LEFT, HAS_OUTCOME, IS_CURRENT, cleaned, folded
from stayscope.operators import reports
from stayscope.operators.grouping import (
    COUNT_TOTALS,
    roll_up_counts,
    filter_unique_keys,
    with_overall_aggregates,
)
from stayscope.operators.joins import lookup_join
from stayscope.operators.labels import restore_display_labels
from stayscope.operators.numbering import with_running_totals
from stayscope.schema import StarSchema
from stayscope.sources.scratch import materialized

IS_HIGH_RISK = f"risk_score >= {HIGH_RISK_THRESHOLD}"

RULE_SETS = {"five_factor": SEGMENT_RULES, "four_factor": ACTION_RULES}

PARITY_GROUPS = {
    "gender": folded("gender"),
    "marital_status": folded("marital_status"),
    "age": "IF(age < 40, 'under 40', '40 or over')",
}


def score_employees(
    star: StarSchema,
    rules: Sequence[Rule] = SEGMENT_RULES,
    shown: Sequence[str] = ("employee_number",),
) -> DataFrame:
    """Return current employees' facts with their job, ``risk_score`` and the ``shown`` columns."""
    return reports.current_employees(rules, shown).run(*star)


def assign_risk_buckets(
    star: StarSchema, rules: Sequence[Rule] = SEGMENT_RULES
) -> DataFrame:
    """Return each current employee's risk score, its inputs and their ``risk_bucket``."""
    return score_employees(star, rules).selectExpr(
        "snapshot_id",
        "employee_number",
        "department",
        "job_role",
        "over_time",
        "business_travel",
        "years_at_company",
        "monthly_income",
        "job_satisfaction",
        "work_life_balance",
        "environment_satisfaction",
        "risk_score",
        f"{risk_bucket()} AS risk_bucket",
    )


def rank_employees_by_risk(
    star: StarSchema, rules: Sequence[Rule] = ACTION_RULES
) -> DataFrame:
    """Return each current employee's risk score and its company-wide dense rank.

    The rules produce only a few distinct scores. Ranks are looked up in a sorted array of the
    observed scores, which avoids a global sort of the employees.
    """
    scored_df = score_employees(star, rules)
    scores_desc = scored_df.selectExpr(
        "sort_array(collect_set(risk_score), false)"
    ).scalar()
    return scored_df.withColumn("scores", scores_desc).selectExpr(
        "snapshot_id",
        *reports.ACTION_COLUMNS,
        "array_position(scores, risk_score) AS risk_rank",
    )


def action_lists_by_department(
    star: StarSchema,
    size: int = reports.ACTION_LIST_SIZE,
    rules: Sequence[Rule] = ACTION_RULES,
) -> DataFrame:
    """Return each department's highest-risk employees and the ``reasons`` for their scores.

    Ties are broken by lowest income. Spark applies the row number limit within each task before
    the shuffle, so large departments do not cause skew.
    """
    position_expr = (
        f"row_number() OVER (PARTITION BY department ORDER BY {reports.ACTION_ORDER})"
    )
    action_lists_df = (
        score_employees(star, rules)
        .selectExpr("* EXCEPT (department)", f"{folded('department')} AS department")
        .selectExpr("*", f"{position_expr} AS list_position")
        .where(f"list_position <= {size}")
        .selectExpr(
            "department",
            "list_position",
            "employee_number",
            "job_role",
            "monthly_income",
            "risk_score",
            f"{risk_reasons(rules)} AS reasons",
        )
    )
    return restore_display_labels(action_lists_df, ["department"], star.job)


def risk_by_job(
    star: StarSchema, labels: Sequence[str] = ("department", "job_role")
) -> DataFrame:
    """Aggregate current headcount per risk bucket and high-risk monthly payroll by job ``labels``."""
    summary_df = (
        score_employees(star, shown=())
        .selectExpr(
            *map_columns(folded, labels), "monthly_income", f"{risk_bucket()} AS bucket"
        )
        .groupBy(*labels)
        .agg(
            *named_columns(
                high_risk="count_if(bucket = 'High')",
                medium_risk="count_if(bucket = 'Medium')",
                low_risk="count_if(bucket = 'Low')",
                high_risk_pct=percent("count_if(bucket = 'High')", "count(*)"),
                high_risk_payroll="sum(IF(bucket = 'High', monthly_income, 0))",
            )
        )
    )
    return restore_display_labels(summary_df, labels, star.job)


def simulate_interventions(
    star: StarSchema, remediable_rules: Sequence[Rule] = REMEDIABLE_RULES
) -> DataFrame:
    """Count high-risk employees by resulting bucket for each department and set of ``remedies``.

    Each remedy removes one rule's points from the score. Employees with the same points are
    pre-aggregated, so only the counts are exploded across scenarios.
    """
    points_by_rule = {rule.column: risk_score([rule]) for rule in remediable_rules}
    scenarios = explode_rows(
        {"remedies": literal(",".join(remedies)), "relief": " + ".join(remedies)}
        for size in range(1, len(points_by_rule) + 1)
        for remedies in combinations(points_by_rule, size)
    )
    adjusted_bucket = risk_bucket("risk_score - relief")
    outcome_conditions = {
        "high_risk": "true",
        "reached": "relief > 0",
        "still_high": f"{adjusted_bucket} = 'High'",
        "to_medium": f"{adjusted_bucket} = 'Medium'",
        "to_low": f"{adjusted_bucket} = 'Low'",
    }
    count_exprs = {
        name: f"sum(IF({IS_HIGH_RISK} AND {condition}, count, 0))"
        for name, condition in outcome_conditions.items()
    }
    summary_df = (
        score_employees(star, shown=())
        .groupBy(
            *named_columns(department=folded("department"), **points_by_rule),
            "risk_score",
        )
        .count()
        .selectExpr("*", scenarios)
        .groupBy("department", "remedies")
        .agg(*named_columns(**count_exprs))
    )
    return restore_display_labels(summary_df, ["department"], star.job)


def flag_parity(star: StarSchema) -> DataFrame:
    """Compare high-risk rates by gender, marital status and age group with the overall rate."""
    unpivot_expr = explode_rows(
        {"attribute": literal(name), "attribute_value": name} for name in PARITY_GROUPS
    )
    summary_df = (
        score_employees(star, shown=list(PARITY_GROUPS))
        .groupBy(*named_columns(**PARITY_GROUPS))
        .agg(
            *named_columns(employees="count(*)", high_risk=f"count_if({IS_HIGH_RISK})")
        )
        .selectExpr(unpivot_expr, "employees", "high_risk")
        .groupBy("attribute", "attribute_value")
        .agg(*named_columns(employees="sum(employees)", high_risk="sum(high_risk)"))
    )
    return with_overall_aggregates(
        summary_df, share="sum(high_risk) / sum(employees)"
    ).selectExpr(
        "* EXCEPT (overall)",
        f"{percent('high_risk', 'employees')} AS high_risk_pct",
        "try_divide(high_risk / employees, overall.share) AS ratio_to_overall",
    )


def high_risk_pay_gaps(star: StarSchema) -> DataFrame:
    """Compare each high-risk employee's pay with all current employees of the same role and level.

    Ranks and exact medians come from a running total over each peer group's distinct incomes, which
    avoids both a self-join and moving a whole peer group into one partition.
    """
    peer_keys = ["job_role", "job_level"]
    income_keys = [*peer_keys, "monthly_income"]
    # One pass keeps a row for each high-risk employee, and only a count per income for the others.
    high_risk_struct = (
        f"IF({IS_HIGH_RISK}, struct(snapshot_id, employee_number, risk_score), NULL)"
    )
    staff_df = materialized(
        score_employees(star)
        .selectExpr(*map_columns(folded, income_keys), f"{high_risk_struct} AS person")
        .groupBy(*income_keys, "person")
        .count()
    )
    income_counts_df = staff_df.groupBy(*income_keys).agg(
        *named_columns(earners="sum(count)")
    )
    cumulative_df = materialized(
        with_running_totals(
            income_counts_df, "earners", income_keys[-1], peer_keys, bits=32
        )
    )

    def get_income_at(index_expr: str) -> str:
        return (
            f"bigint(max(monthly_income) FILTER (WHERE total_before <= {index_expr}))"
        )

    middle_values_sum = (
        f"{get_income_at('(total - 1) DIV 2')} + {get_income_at('total DIV 2')}"
    )
    medians_df = cumulative_df.groupBy(*peer_keys).agg(
        *named_columns(peer_median=safe_divide(middle_values_sum, "2"))
    )
    high_risk_df = staff_df.where("person IS NOT NULL").selectExpr(
        *income_keys, "person.*"
    )
    ranked_df = lookup_join(
        high_risk_df, cumulative_df, income_keys, spread_by="snapshot_id"
    )
    with_median_df = lookup_join(
        ranked_df, medians_df, peer_keys, spread_by="snapshot_id", sampled=high_risk_df
    )
    return with_median_df.selectExpr(
        "snapshot_id",
        "employee_number",
        "risk_score",
        "monthly_income",
        "total AS peers",
        "total_before AS peers_paid_less",
        "peer_median",
        "CAST(monthly_income - peer_median AS DECIMAL(12, 2)) AS pay_gap",
    )


def backtest_scores(star: StarSchema, later_extract_df: DataFrame) -> DataFrame:
    """Return observed attrition per rule set and score, with precision and recall at that threshold.

    Employees whose later record is missing, duplicated or has no known outcome are excluded.
    """
    outcome_expr = f"IF({HAS_OUTCOME}, {HAS_LEFT}, NULL)"
    counts_df = (
        score_employees(
            _with_later_value(star, later_extract_df, outcome_expr), shown=["later"]
        )
        .where("later IS NOT NULL")
        .groupBy(
            *named_columns(
                **{name: risk_score(rules) for name, rules in RULE_SETS.items()}
            )
        )
        .agg(*named_columns(employees="count(*)", attrition_yes="count_if(later)"))
        .selectExpr(
            explode_rows(
                {"rule_set": literal(name), "risk_score": name} for name in RULE_SETS
            ),
            *COUNT_TOTALS,
        )
    )
    threshold_window = "OVER (PARTITION BY rule_set ORDER BY risk_score DESC)"
    true_positives = f"sum(attrition_yes) {threshold_window}"
    return roll_up_counts(counts_df, ["rule_set", "risk_score"]).selectExpr(
        "*",
        f"{percent(true_positives, f'sum(employees) {threshold_window}')} AS precision_pct",
        f"{percent(true_positives, 'sum(attrition_yes) OVER (PARTITION BY rule_set)')} AS recall_pct",
    )


def bucket_migration(star: StarSchema, later_extract_df: DataFrame) -> DataFrame:
    """Count transitions from each risk bucket to a bucket, Left or Unknown in the later extract."""
    to_bucket_expr = f"""CASE
        WHEN {IS_CURRENT} THEN {risk_bucket(risk_score())}
        WHEN {HAS_LEFT} THEN 'Left'
    END"""
    from_bucket_total = "sum(employees) OVER (PARTITION BY from_bucket)"
    return (
        score_employees(
            _with_later_value(star, later_extract_df, to_bucket_expr), shown=["later"]
        )
        .groupBy(
            *named_columns(
                from_bucket=risk_bucket(), to_bucket="coalesce(later, 'Unknown')"
            )
        )
        .agg(*named_columns(employees="count(*)"))
        .selectExpr("*", f"{percent('employees', from_bucket_total)} AS share_pct")
    )


def _with_later_value(
    star: StarSchema, extract_df: DataFrame, value_expr: str
) -> StarSchema:
    """Add a ``later`` column to the employee dimension by evaluating ``value_expr`` on the extract.

    The value is null unless the employee has exactly one row in ``extract_df``.
    """
    cleaned_df = extract_df.selectExpr(*map_columns(cleaned, extract_df.columns))
    later_df = filter_unique_keys(
        cleaned_df.selectExpr("employee_number", f"{value_expr} AS later")
    )
    return star._replace(
        employee=star.employee.join(later_df, "employee_number", "left")
    )
