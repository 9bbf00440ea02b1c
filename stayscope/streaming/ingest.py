"""Streaming ingestion jobs that write one row per change: staged records and dated facts."""

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import map_columns
from stayscope.functions.text import cleaned
from stayscope.operators.dimensions import with_job_keys
from stayscope.operators.history import filter_valid_changes
from stayscope.operators.joins import lookup_join
from stayscope.operators.screening import missing_columns
from stayscope.schema import (
    CHANGE_COLUMNS,
    FACT_VALUES,
    JOB_ATTRIBUTES,
    REQUIRED_COLUMNS,
    ddl,
)
from stayscope.session import run_concurrently
from stayscope.streaming.feed import ChangeFeedJob
from stayscope.streaming.ledger import Ledger

_KEY_COLUMNS = ("change_id", "effective_at", "employee_number")
DATED_FACT_COLUMNS = (*_KEY_COLUMNS, "employee_key", "job_key", *FACT_VALUES)


class StagingIngest(ChangeFeedJob):
    """Stages complete records unchanged, and quarantines those that lack a required value."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        quarantine_schema = ddl(CHANGE_COLUMNS, missing_columns="string")
        self.staging = Ledger(
            spark, f"{folder}/staging", ddl(CHANGE_COLUMNS), "entered_at"
        )
        self.quarantine = Ledger(
            spark, f"{folder}/quarantine", quarantine_schema, "entered_at"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        missing_expr = missing_columns([*REQUIRED_COLUMNS, "effective_at"])
        return changes.selectExpr(*CHANGE_COLUMNS, f"{missing_expr} AS missing_columns")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        valid_df = batch_df.where("missing_columns = ''").drop("missing_columns")
        invalid_df = batch_df.where("missing_columns != ''")
        bounds = self.staging.extent_of(batch_df)
        run_concurrently(
            batch_df.sparkSession,
            lambda: self.staging.append(self.staging.unseen(valid_df, bounds)),
            lambda: self.quarantine.append(self.quarantine.unseen(invalid_df, bounds)),
        )

    def result(self) -> DataFrame:
        """Return each change's status (staged or quarantined) and any missing columns."""
        output_columns = ("change_id", "employee_number", "effective_at")
        staged_df = self.staging.read().selectExpr(*output_columns, "'staged'", "''")
        quarantined_df = self.quarantine.read().selectExpr(
            *output_columns, "'quarantined'", "missing_columns"
        )
        return staged_df.union(quarantined_df).toDF(
            *output_columns, "status", "missing_columns"
        )


class FactAppend(ChangeFeedJob):
    """Appends a dated fact per change. Unmatched dimension keys are left null.

    The dimensions are fixed at startup; restart the job to pick up newer ones.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job: DataFrame, employee: DataFrame
    ):
        super().__init__(spark, folder)
        self.job = job
        self.employee_keys = employee.select("employee_number", "employee_key")
        self.facts = Ledger(
            spark, f"{folder}/facts", ddl(DATED_FACT_COLUMNS), "effective_at"
        )

    def prepare(self, changes: DataFrame) -> DataFrame:
        cleaned_exprs = map_columns(cleaned, (*JOB_ATTRIBUTES, *FACT_VALUES))
        return filter_valid_changes(changes).selectExpr(*_KEY_COLUMNS, *cleaned_exprs)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = with_job_keys(self.facts.unseen(batch_df), self.job)
        facts_df = lookup_join(
            new_df,
            self.employee_keys,
            ["employee_number"],
            "left",
            "change_id",
            sampled=batch_df,
        )
        self.facts.append(facts_df.selectExpr(*DATED_FACT_COLUMNS))

    def result(self) -> DataFrame:
        return self.facts.read()
