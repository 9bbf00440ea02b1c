"""An append-only table for streaming output, with deduplication and small-file compaction."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from stayscope.operators.grouping import deduplicate_by_key
from stayscope.sources.files import SharedPath
from stayscope.sources.versions import VersionedFolder, empty_table
from stayscope.sources.writing import write_parquet

# Minimum number of similarly sized appends that triggers a compaction.
COMPACTION_FAN_IN = 4

# Small pages let a filter on the sort column skip most non-matching rows.
_PARQUET_PAGE_OPTIONS = {"parquet.page.row.count.limit": "512"}


class BatchBounds(NamedTuple):
    """The months and the range of change ids that a batch covers."""

    months: list[int]
    lowest_id: int | None
    highest_id: int | None


class Ledger:
    """Rows with a ``change_id``, stored at ``path`` and partitioned by month of ``date_column``.

    Batches are deduplicated against the table itself, so no streaming state grows with the feed.
    Duplicates are identical in every column, so they always fall in the same month partition. Each
    append writes a new folder that becomes visible once committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: str,
        date_column: str,
        sort_column: str = "change_id",
    ):
        self.spark = spark
        self.columns = columns
        self.sorted_by = sort_column
        self.month = f"year({date_column}) * 100 + month({date_column})"
        self._versions = VersionedFolder(spark, path)

    def read(self, months: Sequence[int] | None = None) -> DataFrame:
        """Read all rows, or only ``months`` (e.g. 202503) without listing other months' files."""
        return self._read(self._versions.folders_in_use(), months)

    def extent_of(self, batch_df: DataFrame) -> BatchBounds:
        bounds_df = batch_df.selectExpr(
            f"collect_set({self.month})", "min(change_id)", "max(change_id)"
        )
        return BatchBounds(*bounds_df.first())

    def unseen(
        self, batch_df: DataFrame, bounds: BatchBounds | None = None
    ) -> DataFrame:
        """Deduplicate ``batch_df`` by ``change_id`` and drop changes that are already stored.

        Only stored ids within the batch's bounds are read.
        """
        months, min_id, max_id = bounds or self.extent_of(batch_df)
        if not months:
            return batch_df
        existing_df = self.read(months).where(
            f"change_id BETWEEN {min_id} AND {max_id}"
        )
        return deduplicate_by_key(batch_df, "change_id").join(
            existing_df, "change_id", "left_anti"
        )

    def append(self, df: DataFrame, batch_id: int | None = None) -> None:
        """Append ``df`` atomically. If the last append had this ``batch_id``, do nothing."""
        current = self._versions.current()
        if batch_id is not None and current and current.notes["batch_id"] == batch_id:
            return
        self._write(df, self._versions.folders_in_use(), batch_id)
        folders = self._versions.folders_in_use()
        if (
            len(folders) >= COMPACTION_FAN_IN
            and (num_to_compact := self._alike(folders)) >= COMPACTION_FAN_IN
        ):
            self._write(
                self._read(folders[-num_to_compact:]),
                folders[:-num_to_compact],
                batch_id,
            )

    def _alike(self, folders: list[str]) -> int:
        """Return how many of the latest folders qualify for size-tiered compaction.

        The oldest selected folder is at most twice the size of all newer ones combined. A row is
        thus rewritten only when its folder grows by half, and the folder count grows
        logarithmically with table size.
        """
        sizes = [SharedPath(self.spark, folder).size() for folder in reversed(folders)]
        return max(
            (n + 1 for n, size in enumerate(sizes) if size <= 2 * sum(sizes[:n])),
            default=0,
        )

    def _read(
        self, folders: list[str], months: Sequence[int] | None = None
    ) -> DataFrame:
        paths = [
            f"{folder}/{name}"
            for folder in folders
            for name in SharedPath(self.spark, folder).names()
            if name.startswith("month=") and (months is None or int(name[6:]) in months)
        ]
        if not paths:
            return empty_table(self.spark, self.columns)
        return self.spark.read.schema(self.columns).parquet(*paths)

    def _write(
        self, df: DataFrame, retained_folders: list[str], batch_id: int | None
    ) -> None:
        partitioned_df = df.selectExpr("*", f"{self.month} AS month").hint(
            "rebalance", "month"
        )
        sorted_df = partitioned_df.sortWithinPartitions("month", self.sorted_by)
        with self._versions.next_version(
            extends=retained_folders, batch_id=batch_id
        ) as folder:
            write_parquet(
                sorted_df,
                folder,
                append=True,
                partition_by=["month"],
                **_PARQUET_PAGE_OPTIONS,
            )
