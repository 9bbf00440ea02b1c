"""Change feed reader, streaming job base class and backfill support."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayscope.schema import CHANGE_COLUMNS, ddl
from stayscope.session import WIDE_ROW_SETTINGS, default_settings
from stayscope.sources.sizes import estimate_partition_count
from stayscope.sources.versions import VersionedFolder
from stayscope.sources.writing import write_parquet

# RocksDB keeps state on disk and checkpoints only the changelog, so it can exceed executor memory.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_change_feed(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream change records from Parquet files in ``folder`` and its subfolders."""
    reader = spark.readStream.schema(ddl(CHANGE_COLUMNS))
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder, recursiveFileLookup=True)


class ChangeFeedJob(ABC):
    """Base class for streaming jobs that keep their output tables and checkpoint under ``folder``.

    After a failure, Spark retries the uncommitted batch. ``store`` must therefore be idempotent,
    whether the previous attempt wrote none, some or all of that batch.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, changes: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch of prepared rows."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Trigger every ``interval`` (e.g. '5 minutes'), or process available data and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with default_settings(self.spark, STATE_STORE_SETTINGS | WIDE_ROW_SETTINGS):
            return (
                self.prepare(changes)
                .writeStream.foreachBatch(self.store)
                .option("checkpointLocation", f"{self.folder}/progress")
                .trigger(**trigger)
                .start()
            )


def backfill(
    job: ChangeFeedJob, archive_df: DataFrame, num_deliveries: int = 3
) -> None:
    """Replay an archived table of changes through ``job``, in storage order.

    The archive is copied once to the job's folder, split into delivery batches of about equal size.
    The job stops after each delivery and resumes from its checkpoint for the next, so rerunning a
    failed backfill continues where it left off. An archive that already consists of many Parquet
    files needs no copy: pass its folder to ``read_change_feed``.
    """
    spark = job.spark
    versions = VersionedFolder(spark, f"{job.folder}/backfill")
    if versions.current() is None:
        with versions.next_version(deliveries=num_deliveries) as folder:
            batched_df = _assign_delivery_batches(archive_df, num_deliveries)
            write_parquet(batched_df, folder, append=True, partition_by=["delivery"])
    folder, metadata = versions.require_current()
    # The state partition count is fixed on the first run, and AQE can't coalesce these partitions.
    shuffle_settings = {
        "spark.sql.shuffle.partitions": str(estimate_partition_count(archive_df))
    }
    for delivery in range(metadata["deliveries"]):
        # Use a glob pattern, since an empty delivery has no partition folder.
        changes = read_change_feed(spark, f"{folder}/delivery={{{delivery}}}")
        with default_settings(spark, shuffle_settings):
            query = job.start(changes)
        query.awaitTermination()


def _assign_delivery_batches(archive_df: DataFrame, num_deliveries: int) -> DataFrame:
    indexed_df = archive_df.selectExpr("*", "monotonically_increasing_id() AS place")
    upper_bounds = indexed_df.approxQuantile(
        "place", [n / num_deliveries for n in range(1, num_deliveries)], 0.001
    )
    delivery_expr = " + ".join(
        ["0", *(f"int(place > {int(bound)})" for bound in upper_bounds)]
    )
    return indexed_df.selectExpr(*archive_df.columns, f"{delivery_expr} AS delivery")
