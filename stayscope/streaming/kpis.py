"""Streaming jobs that incrementally maintain small KPI tables."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import map_columns, is_in, named_columns
from stayscope.functions.ratios import ATTRITION_RATE
from stayscope.functions.tenure import IS_NEW_HIRE
from stayscope.functions.text import HAS_LEFT, canonical, is_yes
from stayscope.operators.grouping import roll_up_counts
from stayscope.operators.history import filter_valid_changes
from stayscope.sources.versions import VersionedTable
from stayscope.streaming.feed import ChangeFeedJob
from stayscope.streaming.headcounts import stream_headcount_deltas
from stayscope.streaming.ledger import Ledger

# An exit counts as late if it is entered more than a week after it took effect.
LATE_AFTER_HOURS = 168


class DepartmentAttrition(ChangeFeedJob):
    """Maintains attrition per department, based on each employee's latest record.

    Each batch contains only deltas to the department counts, including retractions for employees
    who transferred or were rehired. The deltas are added to the stored totals once per batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        rates_schema = (
            "department string, employees bigint, attrition_yes bigint, "
            "attrition_rate_pct decimal(5,2)"
        )
        self.rates = VersionedTable(spark, f"{folder}/rates", initially=rates_schema)

    def prepare(self, changes: DataFrame) -> DataFrame:
        return stream_headcount_deltas(changes)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        version = self.rates.current()
        if version and version.notes["batch_id"] == batch_id:
            # The batch is already written, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        counts_df = roll_up_counts(
            self.rates.read().select(*batch_df.columns).union(batch_df), ["department"]
        )
        rates_df = counts_df.where("employees > 0").selectExpr("*", ATTRITION_RATE)
        self.rates.replace(rates_df, batch_id=batch_id)

    def result(self) -> DataFrame:
        return self.rates.read()


class WeeklyExits(ChangeFeedJob):
    """Maintains exit counts per week and department. Late records update their event-time week.

    Only the months affected by a batch are recomputed.
    """

    KINDS = {
        "early_exits": IS_NEW_HIRE,
        "overtime_exits": is_yes("over_time"),
        "late_exits": f"entered_at > effective_at + INTERVAL {LATE_AFTER_HOURS} HOURS",
    }

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        keys_ddl = "week_start date, department string"
        flags_ddl = ", ".join(f"{kind} boolean" for kind in self.KINDS)
        counts_ddl = ", ".join(f"{kind} bigint" for kind in ("exits", *self.KINDS))
        exits_schema = f"change_id bigint, {keys_ddl}, {flags_ddl}"
        self.exits = Ledger(spark, f"{folder}/exits", exits_schema, "week_start")
        self.weeks = VersionedTable(
            spark, f"{folder}/weeks", initially=f"{keys_ddl}, {counts_ddl}"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        return (
            filter_valid_changes(changes)
            .selectExpr(
                *map_columns(canonical, changes.columns),
                "CAST(effective_at AS date) AS day",
            )
            .where(HAS_LEFT)
            .select(
                "change_id",
                *named_columns(week_start="date_sub(day, weekday(day))"),
                "department",
                *named_columns(**self.KINDS),
            )
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        bounds = self.exits.extent_of(batch_df)
        if not bounds.months:
            return
        self.exits.append(self.exits.unseen(batch_df, bounds))
        agg_exprs = named_columns(
            exits="count(*)", **{kind: f"count_if({kind})" for kind in self.KINDS}
        )
        recomputed_df = (
            self.exits.read(bounds.months)
            .groupBy("week_start", "department")
            .agg(*agg_exprs)
        )
        unchanged_df = self.weeks.read().where(
            f"NOT {is_in(self.exits.month, bounds.months)}"
        )
        self.weeks.replace(recomputed_df.unionByName(unchanged_df).hint("rebalance"))

    def result(self) -> DataFrame:
        return self.weeks.read()
