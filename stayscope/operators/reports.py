"""Standard reports over the star schema.

Reports are written in Spark SQL because persistent views require SQL text. The same query runs
directly on DataFrames, so a report and its view cannot drift apart.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stayscope.functions.expressions import map_columns
from stayscope.functions.ratios import percent, safe_divide
from stayscope.functions.risk import (
    ACTION_RULES,
    SEGMENT_RULES,
    Rule,
    risk_bucket,
    risk_score,
)
from stayscope.functions.tenure import tenure_band
from stayscope.functions.text import HAS_LEFT, IS_CURRENT, folded, display_label
from stayscope.operators.joins import join_employee_dimension
from stayscope.operators.numbering import with_list_position
from stayscope.schema import FACT_COLUMNS, JOB_ATTRIBUTES

# Rates for groups below this headcount are too noisy to be meaningful.
MIN_GROUP_SIZE = 15
ACTION_LIST_SIZE = 25
TOP_ROLES = 10

ACTION_ORDER = "risk_score DESC, monthly_income, employee_number, snapshot_id"
ACTION_COLUMNS = (
    "employee_number",
    "department",
    "job_role",
    "over_time",
    "years_at_company",
    "monthly_income",
    "job_satisfaction",
    "work_life_balance",
    "risk_score",
)

# Use sum rather than count so that an empty table yields a null leaver count, like its rate.
_LEAVER_COUNT_SQL = f"sum(IF({HAS_LEFT}, 1, 0))"
_ATTRITION_METRICS_SQL = f"{_LEAVER_COUNT_SQL} AS attrition_yes, {percent(_LEAVER_COUNT_SQL, 'count(*)')} AS attrition_rate_pct"


@dataclass(frozen=True)
class Report:
    """A SQL template over ``{fact}``, ``{job}`` and ``{staff}`` (facts joined to employees).

    Only the employee columns referenced in the SQL are guaranteed to be present in ``{staff}``.
    """

    sql: str

    def run(
        self,
        fact: DataFrame,
        job: DataFrame | None = None,
        employee: DataFrame | None = None,
    ) -> DataFrame:
        """Run the report on DataFrames. Unused dimensions can be omitted."""
        staff_df = None
        if "{staff}" in self.sql:
            # Prune unused columns first, as they affect whether the dimension can be broadcast.
            sql_tokens = {"employee_key", *re.findall(r"\w+", self.sql.lower())}
            referenced_columns = [
                column for column in employee.columns if column.lower() in sql_tokens
            ]
            staff_df = join_employee_dimension(
                fact, employee.select(*referenced_columns)
            )
        inputs = {"fact": fact, "job": job, "staff": staff_df}
        # Spark uncaches DataFrames passed to a query, so wrap each one in a no-op filter.
        tables = {
            name: df.where("true") for name, df in inputs.items() if df is not None
        }
        return fact.sparkSession.sql(self.sql, **tables)

    def view_definition(self) -> str:
        """Return the equivalent query over ``{fact}``, ``{job}`` and ``{employee}``."""
        return self.sql.replace(
            "{staff}", "(SELECT * FROM {fact} JOIN {employee} USING (employee_key))"
        )

    def without(self, column: str) -> "Report":
        return Report(f"SELECT * EXCEPT ({column}) FROM ({self.sql})")


@dataclass(frozen=True)
class Mean:
    """A report column holding the mean of a non-null measure as ``DECIMAL(precision, 2)``."""

    name: str
    measure: str
    precision: int = 10

    def of(self, sum_expr: str, count_expr: str) -> str:
        return f"{safe_divide(sum_expr, count_expr, self.precision)} AS {self.name}"

    def over_rows(self) -> str:
        return self.of(f"sum({self.measure})", "count(*)")


def company_attrition(means: Sequence[Mean] = ()) -> Report:
    """Build a single-row report of headcount, leavers and attrition rate across all facts."""
    columns = [
        "count(*) AS total_employees",
        _ATTRITION_METRICS_SQL,
        *(mean.over_rows() for mean in means),
    ]
    return Report(f"SELECT {', '.join(columns)} FROM {{fact}}")


def attrition_by_fact(alias: str, group_expr: str) -> Report:
    """Build an attrition report grouped by an expression over fact columns, with no joins."""
    return Report(
        f"SELECT {group_expr} AS {alias}, count(*) AS employees, {_ATTRITION_METRICS_SQL} FROM {{fact}} GROUP BY ALL"
    )


def attrition_by_job(
    labels: Sequence[str], means: Sequence[Mean] = (), min_employees: int = 1
) -> Report:
    """Build an attrition report grouped by normalized job ``labels``.

    Facts are pre-aggregated by job key. The join then sees one row per job, so it is unaffected by
    fact table size or job key skew.
    """
    sum_exprs = [f"sum({mean.measure}) AS {mean.name}_total" for mean in means]
    display_label_joins = " ".join(
        f"""LEFT JOIN (SELECT {folded(label)} AS {label}, {display_label(label)} AS shown_{label}
                       FROM {{job}} GROUP BY ALL) USING ({label})"""
        for label in labels
    )
    columns = [
        *(f"shown_{label} AS {label}" for label in labels),
        "sum(facts) AS employees",
        "sum(leavers) AS attrition_yes",
        f"{percent('sum(leavers)', 'sum(facts)')} AS attrition_rate_pct",
        *(mean.of(f"sum({mean.name}_total)", "sum(facts)") for mean in means),
    ]
    return Report(f"""
        SELECT {", ".join(columns)}
        FROM (SELECT {", ".join(["job_key", "count(*) AS facts", *sum_exprs])}, {_LEAVER_COUNT_SQL} AS leavers
              FROM {{fact}} GROUP BY job_key)
        JOIN (SELECT job_key, {", ".join(map_columns(folded, labels))} FROM {{job}}) USING (job_key)
        {display_label_joins}
        GROUP BY {", ".join(f"shown_{label}" for label in labels)}
        HAVING sum(facts) >= {min_employees}""")


def current_employees(
    rules: Sequence[Rule] = SEGMENT_RULES, extra_columns: Sequence[str] = ()
) -> Report:
    """Build a report of current employees' facts with their job, ``extra_columns`` and risk score.

    Job labels are joined last to keep them out of the shuffle of the two large tables.
    """
    return Report(f"""
        SELECT {", ".join([*FACT_COLUMNS, *JOB_ATTRIBUTES, *extra_columns])},
               {risk_score(rules)} AS risk_score
        FROM {{staff}} JOIN {{job}} USING (job_key)
        WHERE {IS_CURRENT}""")


def risk_segments(rules: Sequence[Rule] = SEGMENT_RULES) -> Report:
    """Build a report of headcount and mean score, income and tenure per risk bucket."""
    means = (
        Mean("avg_risk_score", "risk_score"),
        Mean("avg_monthly_income", "monthly_income", 12),
        Mean("avg_years_at_company", "years_at_company"),
    )
    return Report(f"""
        SELECT {risk_bucket()} AS risk_bucket, count(*) AS employees,
               {", ".join(mean.over_rows() for mean in means)}
        FROM ({current_employees(rules).sql})
        GROUP BY ALL""")


def action_list(
    size: int = ACTION_LIST_SIZE, rules: Sequence[Rule] = ACTION_RULES
) -> Report:
    """Build a report of the highest-risk current employees, breaking ties by lowest income.

    A dense rank depends only on higher scores, all of which are in the top N. The limit is
    therefore applied first, locally in each task, and only the remaining rows are ranked.
    """
    scored_report = current_employees(rules, ["employee_number"])
    return Report(f"""
        SELECT {", ".join(ACTION_COLUMNS)},
               CAST(dense_rank() OVER (ORDER BY risk_score DESC) AS bigint) AS risk_rank,
               row_number() OVER (ORDER BY {ACTION_ORDER}) AS list_position
        FROM ({scored_report.sql} ORDER BY {ACTION_ORDER} LIMIT {size})
        ORDER BY list_position""")


ATTRITION_OVERALL = company_attrition()
ATTRITION_BY_DEPARTMENT = attrition_by_job(["department"])
ATTRITION_BY_JOBROLE = attrition_by_job(["department", "job_role"])
ATTRITION_BY_OVERTIME = attrition_by_job(["over_time"])
ATTRITION_BY_TENURE_BAND = attrition_by_fact("tenure_band", tenure_band())
EXECUTIVE_MEANS = (
    Mean("avg_monthly_income", "monthly_income", 12),
    Mean("avg_years_at_company", "years_at_company", 12),
    Mean("avg_worklife_balance", "work_life_balance", 12),
    Mean("avg_job_satisfaction", "job_satisfaction", 12),
)
EXECUTIVE_SUMMARY = company_attrition(EXECUTIVE_MEANS)
KEY_DRIVER_DEPARTMENT_ROLES = attrition_by_job(
    ["department", "job_role"], min_employees=MIN_GROUP_SIZE
)
OVERTIME_IMPACT = attrition_by_job(
    ["over_time"],
    [
        Mean("avg_job_satisfaction", "job_satisfaction"),
        Mean("avg_worklife_balance", "work_life_balance"),
    ],
)
RISK_SEGMENTS = risk_segments()
ACTION_LIST = action_list()


def top_department_roles(roles_df: DataFrame, size: int = TOP_ROLES) -> DataFrame:
    """Return the top department roles by attrition rate, breaking ties by highest headcount."""
    sort_columns = ["attrition_rate_pct", "employees", "department", "job_role"]
    top_df = roles_df.orderBy(sort_columns, ascending=[False, False, True, True]).limit(
        size
    )
    return with_list_position(
        top_df, "attrition_rate_pct DESC", "employees DESC", "department", "job_role"
    )


def rank_overtime_groups(groups_df: DataFrame) -> DataFrame:
    """Rank overtime groups by descending attrition rate."""
    return with_list_position(groups_df, "attrition_rate_pct DESC", "over_time")


def rank_tenure_bands(bands_df: DataFrame) -> DataFrame:
    """Rank tenure bands by descending headcount."""
    return with_list_position(bands_df, "employees DESC", "tenure_band")
