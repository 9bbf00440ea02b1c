"""Derive rosters, job periods, monthly rates and alerts from the change feed.

Changes are applied by effective time, not arrival time. Ties are broken by the highest change ID,
and duplicate deliveries of a change count once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import map_columns, named_columns, struct
from stayscope.functions.ratios import ATTRITION_RATE, percent
from stayscope.functions.risk import HIGH_RISK_THRESHOLD, risk_score
from stayscope.functions.text import HAS_LEFT, IS_CURRENT, canonical, cleaned
from stayscope.operators.grouping import get_latest_rows, filter_unique_keys
from stayscope.operators.runs import find_state_run_starts
from stayscope.schema import EMPLOYEE_COLUMNS, JOB_ATTRIBUTES

CHANGE_ORDER = ("effective_at", "change_id")
ROSTER_COLUMNS = (*EMPLOYEE_COLUMNS, "change_id", "effective_at")
JOB_STATE = ("attrition", *JOB_ATTRIBUTES)

EFFECTIVE_MONTH = "trunc(CAST(effective_at AS date), 'month')"

RETENTION_HORIZON_DAYS = (30, 90, 180)

# 2^14 HyperLogLog registers give a standard error of 0.8%, so a 5% error is six standard errors.
SKETCH_BITS = 14


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with a non-null ``employee_number`` and ``effective_at``."""
    return changes.where("employee_number IS NOT NULL AND effective_at IS NOT NULL")


def build_initial_roster(extract: DataFrame) -> DataFrame:
    """Build a roster of the employees who appear exactly once in the extract.

    ``change_id`` and ``effective_at`` are null, so these rows sort before any change.
    """
    return filter_unique_keys(extract).selectExpr(
        "*",
        "CAST(NULL AS bigint) AS change_id",
        "CAST(NULL AS timestamp_ntz) AS effective_at",
    )


def get_latest_records(changes: DataFrame) -> DataFrame:
    """Return the latest change for each employee, using the roster schema."""
    records = filter_valid_changes(changes).selectExpr(*ROSTER_COLUMNS)
    return get_latest_rows(records, ["employee_number"], CHANGE_ORDER)


def merge_into_roster(roster: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_records`` into the roster, keeping the newer record.

    Merges are idempotent and order-independent.
    """

    def pack_records(df: DataFrame, alias: str) -> DataFrame:
        return df.selectExpr(
            "employee_number", f"{struct(ROSTER_COLUMNS[1:])} AS {alias}"
        )

    def version_expr(alias: str) -> str:
        return struct(f"{alias}.{column}" for column in CHANGE_ORDER)

    latest_record = f"IF({version_expr('offered')} > {version_expr('stored')}, offered, stored) AS record"
    return (
        pack_records(roster, "stored")
        .join(pack_records(updates, "offered"), "employee_number", "full")
        .selectExpr("employee_number", latest_record)
        .selectExpr("employee_number", "record.*")
    )


def build_job_periods(changes: DataFrame) -> DataFrame:
    """Build contiguous SCD Type 2 periods for each employee's job and attrition label."""
    states = filter_valid_changes(changes).selectExpr(
        "employee_number", *CHANGE_ORDER, *map_columns(canonical, JOB_STATE)
    )
    runs = find_state_run_starts(
        states, "employee_number", "effective_at", JOB_STATE, tie_break="change_id"
    )
    return runs.selectExpr(
        "employee_number",
        "effective_at AS valid_from",
        "run_end AS valid_to",
        *JOB_STATE,
    )


def monthly_attrition(extract: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute opening headcount and its attrition by department for each month with changes.

    To avoid a cross join of employees and months, each employee is reduced to one record per month
    in which they changed. Records are then aggregated by validity span, and only the counts are
    exploded over the months of each span.
    """
    changes = filter_valid_changes(changes)
    select_exprs = (
        "employee_number",
        f"{canonical('department')} AS department",
        f"{canonical('attrition')} AS attrition",
    )
    change_rows = changes.selectExpr(
        *select_exprs, *CHANGE_ORDER, f"{EFFECTIVE_MONTH} AS month"
    )
    month_end_rows = get_latest_rows(
        change_rows, ["employee_number", "month"], CHANGE_ORDER
    ).drop(*CHANGE_ORDER)
    records = month_end_rows.unionByName(
        filter_unique_keys(extract.selectExpr(*select_exprs)), allowMissingColumns=True
    )
    window = "OVER (PARTITION BY employee_number ORDER BY month NULLS FIRST)"
    spans = (
        records.selectExpr(
            "*",
            f"lead(month) {window} AS next_month",
            f"lead({HAS_LEFT}) {window} AS leaves",
        )
        .where(IS_CURRENT)
        .groupBy("department", "month", "next_month")
        .agg(*named_columns(employees="count(*)", leavers="count_if(leaves)"))
    )
    months = changes.selectExpr(f"collect_set({EFFECTIVE_MONTH})").scalar()
    in_span = "(month IS NULL OR start > month) AND (next_month IS NULL OR start <= next_month)"
    return (
        spans.withColumn("months", months)
        .selectExpr("*", "explode(months) AS start")
        .where(in_span)
        .groupBy(*named_columns(month_start="start"), "department")
        .agg(
            *named_columns(
                employees="sum(employees)",
                attrition_yes="sum(IF(start = next_month, leavers, 0))",
            )
        )
        .selectExpr("*", ATTRITION_RATE)
    )


def new_hire_retention(
    extract: DataFrame,
    changes: DataFrame,
    horizons: Sequence[int] = RETENTION_HORIZON_DAYS,
) -> DataFrame:
    """Count new hires who left within each horizon (in days), by hire month and department.

    A new hire is an employee present in the feed but not in the extract. Hires count toward a
    horizon only if the feed covers all of it, even if they have already left. This avoids
    overstating attrition for recent cohorts.
    """
    records = filter_valid_changes(changes).selectExpr(
        "employee_number",
        *CHANGE_ORDER,
        *map_columns(canonical, ["department", "attrition"]),
    )
    hires = (
        get_latest_rows(records, ["employee_number", "effective_at"], ["change_id"])
        .groupBy("employee_number")
        .agg(
            *named_columns(
                hired_at="min(effective_at)",
                department="min_by(department, effective_at)",
                left_at=f"min(effective_at) FILTER (WHERE {HAS_LEFT})",
            )
        )
        .join(
            extract.select("employee_number").distinct(), "employee_number", "left_anti"
        )
    )
    horizon_end = "hired_at + make_dt_interval(horizon_days)"
    hire_month = "trunc(CAST(hired_at AS date), 'month')"
    return (
        hires.withColumn("feed_end", records.selectExpr("max(effective_at)").scalar())
        .selectExpr(
            "*", f"explode(array({', '.join(map(str, horizons))})) AS horizon_days"
        )
        .where(f"{horizon_end} <= feed_end")
        .groupBy(*named_columns(hire_month=hire_month), "department", "horizon_days")
        .agg(
            *named_columns(
                hires="count(*)", attrition_yes=f"count_if(left_at <= {horizon_end})"
            )
        )
        .selectExpr("*", f"{percent('attrition_yes', 'hires')} AS attrition_rate_pct")
    )


def score_changes(changes: DataFrame) -> DataFrame:
    """Compute each valid change's five-factor risk score and flag high-risk current employees."""
    return (
        filter_valid_changes(changes)
        .selectExpr(*map_columns(cleaned, changes.columns))
        .selectExpr(
            "employee_number",
            *CHANGE_ORDER,
            f"{risk_score()} AS risk_score",
            f"({IS_CURRENT} AND {risk_score()} >= {HIGH_RISK_THRESHOLD}) IS TRUE AS is_high",
        )
    )


def find_high_risk_transitions(
    scored_changes: DataFrame, key: str = "employee_number"
) -> DataFrame:
    """Return ``score_changes`` rows where a ``key`` becomes high risk, with ``previous_score``."""
    runs = find_state_run_starts(
        scored_changes, key, "effective_at", ["is_high"], ["risk_score"], "change_id"
    )
    return runs.where("is_high").selectExpr(
        *scored_changes.columns, "previous.risk_score AS previous_score"
    )


def feed_volume(changes: DataFrame) -> DataFrame:
    """Count records and approximate distinct employees by month and department, with totals.

    Far more records than employees indicates that an upstream system keeps resending. Totals are
    computed by merging the per-group HyperLogLog sketches, so the feed is scanned once.
    """
    department = f"coalesce({canonical('department')}, '')"
    sketch = f"hll_sketch_agg(employee_number, {SKETCH_BITS})"
    return (
        filter_valid_changes(changes)
        .groupBy(*named_columns(month_start=EFFECTIVE_MONTH, department=department))
        .agg(*named_columns(row_count="count(*)", employees=sketch))
        .cube("month_start", "department")
        .agg(
            *named_columns(
                row_count="sum(row_count)",
                approx_employees="hll_sketch_estimate(hll_union_agg(employees))",
            )
        )
    )
