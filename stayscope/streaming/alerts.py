"""Streaming job that raises an alert whenever a current employee enters the High risk bucket."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import is_in, named_columns, struct
from stayscope.operators.history import find_high_risk_transitions, score_changes
from stayscope.operators.joins import lookup_join
from stayscope.schema import ddl
from stayscope.session import run_concurrently
from stayscope.streaming.feed import ChangeFeedJob
from stayscope.streaming.ledger import Ledger

# Number of employee hash groups. Scores are sorted by group on write and filtered by it on read.
EMPLOYEE_GROUPS = 4096

_KEY_COLUMNS = ("change_id", "employee_number", "effective_at")
_ALERT_COLUMNS = (*_KEY_COLUMNS, "risk_score", "previous_score")


class HighRiskAlerts(ChangeFeedJob):
    """Maintains high-risk alerts according to the event-time order of changes.

    A late change can fall between any two existing ones and raise or retract an alert, so the full
    score history is retained. It is stored in a table rather than in per-employee state, which
    would have to hold all records for a hot key in one task.

    A change affects only the records immediately before and after it. These are either in the same
    month or the last or first of another, and such boundary scores are also stored in ``edges``.
    A batch therefore reads only its employees' scores for the affected months, plus their boundary
    scores, and writes only alert deltas.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        score_schema = ddl(
            _KEY_COLUMNS, risk_score="int", is_high="boolean", employee_group="int"
        )
        alert_schema = ddl(
            _KEY_COLUMNS, risk_score="int", previous_score="int", raised="bigint"
        )
        self.scores = Ledger(
            spark, f"{folder}/scores", score_schema, "effective_at", "employee_group"
        )
        self.edges = Ledger(
            spark, f"{folder}/edges", score_schema, "effective_at", "employee_group"
        )
        self.alerts = Ledger(spark, f"{folder}/alerts", alert_schema, "effective_at")

    def prepare(self, changes: DataFrame) -> DataFrame:
        group_expr = f"pmod(hash(employee_number), {EMPLOYEE_GROUPS}) AS employee_group"
        return score_changes(changes).selectExpr("*", group_expr)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append deltas to ``alerts``: ``raised`` is 1 for a new alert and -1 for a retraction."""
        bounds_df = batch_df.selectExpr(
            f"collect_set({self.scores.month})", "collect_set(employee_group)"
        )
        months, groups = bounds_df.first()
        if not months:
            return
        stored_df = self.scores.read(months).union(self.edges.read())
        if 2 * len(groups) < EMPLOYEE_GROUPS:
            stored_df = stored_df.where(is_in("employee_group", groups))
        employees_df = batch_df.select("employee_number").distinct()
        history_df = lookup_join(
            stored_df, employees_df, ["employee_number"], "left_semi", "change_id"
        )
        # Write alerts first, so a retried batch never computes them against its own stored scores.
        self.alerts.append(_compute_alert_deltas(history_df, batch_df), batch_id)
        run_concurrently(
            self.spark,
            lambda: self.edges.append(
                _get_month_boundary_scores(batch_df, self.scores.month), batch_id
            ),
            lambda: self.scores.append(batch_df, batch_id),
        )

    def result(self) -> DataFrame:
        return _sum_alert_deltas(self.alerts.read()).drop("raised")


def _compute_alert_deltas(history_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Return the alerts computed with the batch minus those computed without it.

    Gaps in ``history_df`` produce the same errors in both timelines, so they cancel out.
    """
    timelines_df = history_df.selectExpr(
        "*", "explode(array(-1, 1)) AS raised"
    ).unionByName(batch_df.selectExpr("*", "1 AS raised"))
    return _sum_alert_deltas(
        find_high_risk_transitions(timelines_df, "employee_number, raised")
    )


def _sum_alert_deltas(deltas: DataFrame) -> DataFrame:
    return (
        deltas.groupBy(*_ALERT_COLUMNS)
        .agg(*named_columns(raised="sum(raised)"))
        .where("raised != 0")
    )


def _get_month_boundary_scores(scores: DataFrame, month_expr: str) -> DataFrame:
    """Return each employee's first and last score per month. Ties use the highest ``change_id``."""
    score_struct = struct(scores.columns)
    first_expr = f"min_by({score_struct}, struct(effective_at, ~change_id))"
    last_expr = f"max_by({score_struct}, struct(effective_at, change_id))"
    return (
        scores.groupBy("employee_number", *named_columns(month=month_expr))
        .agg(*named_columns(edges=f"array_distinct(array({first_expr}, {last_expr}))"))
        .selectExpr("inline(edges)")
    )
