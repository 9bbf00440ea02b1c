"""Month-end close: an archive of as-reported figures and their latest restatements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators import closing
from stayscope.operators.history import ROSTER_COLUMNS
from stayscope.schema import ddl
from stayscope.sources.versions import VersionedFolder, VersionedTable
from stayscope.sources.writing import write_parquet

_RECORDS_SCHEMA = ddl(ROSTER_COLUMNS, is_complete="boolean", month_start="date")


class MonthEndArchive:
    """Archive of closed months under ``folder``. Reported data is immutable once closed."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._closings = VersionedFolder(spark, f"{folder}/reported")
        self._restated = VersionedTable(spark, f"{folder}/restated")

    def close(
        self, extract: DataFrame, changes: DataFrame, through: date = date.max
    ) -> list[date]:
        """Close each open month with changes up to ``through``, then restate all closed months.

        Return the newly closed months, which are committed in a single atomic step.
        """
        current = self._closings.current()
        previous = self._closings.folders_in_use()
        closed = current.notes["months"] if current else []
        months = [
            month for month in closing.months_with_changes(changes) if month <= through
        ]
        due = [month for month in months if str(month) not in closed]
        if due:
            with self._closings.next_version(
                previous, months=[*closed, *map(str, due)]
            ) as folder:
                records = closing.reported_records(extract, changes, due)
                write_parquet(
                    records,
                    f"{folder}/records",
                    partition_by=["month_start"],
                    folders_per_task=1,
                    compression="zstd",
                )
                summaries = closing.reported_summaries(self._records(folder), due)
                write_parquet(summaries, f"{folder}/summaries")
        months_to_restate = sorted({*due, *map(date.fromisoformat, closed)})
        self._restated.replace(
            closing.restated_summaries(extract, changes, months_to_restate)
        )
        return due

    def summaries(self) -> DataFrame:
        """Return two executive summaries per closed month: ``basis`` 'reported' and 'restated'."""
        restated = self._restated.read()
        paths = [f"{folder}/summaries" for folder in self._closings.folders_in_use()]
        return self.spark.read.schema(restated.schema).parquet(*paths).union(restated)

    def snapshot(self, month_start: date) -> DataFrame:
        """Return the complete records underlying a closed month's reported summary."""
        for folder in self._closings.folders_in_use():
            if str(month_start) in self._closings.notes_of(folder)["months"]:
                records = self._records(folder).where(
                    f"month_start = '{month_start}' AND is_complete"
                )
                return records.select(*ROSTER_COLUMNS)
        raise LookupError(f"the month of {month_start} is not closed")

    def _records(self, folder: str) -> DataFrame:
        return self.spark.read.schema(_RECORDS_SCHEMA).parquet(f"{folder}/records")
