"""A persisted roster with one current record per employee, updated in batches.

The roster is merge-on-read: each batch writes a delta with its latest record per employee, which
readers merge with the bucketed base table. Compaction runs only once enough deltas accumulate, so
the cost of a batch scales with its size.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import named_columns
from stayscope.operators import history
from stayscope.sources.files import SharedPath
from stayscope.sources.sizes import estimate_partition_count
from stayscope.sources.versions import BucketedTable, VersionedFolder
from stayscope.sources.writing import write_parquet

log = logging.getLogger(__name__)

ENTRY_QUARTER = "concat(year(entered_at), 'Q', quarter(entered_at))"

# Compaction thresholds: the number of pending deltas, or their size relative to the base table.
MAX_WAITING_BATCHES = 64
MAX_PENDING_RATIO = 0.5


def log_batch(quarter: str) -> None:
    log.info("merged the changes entered in %s", quarter)


class Roster:
    """Bucketed roster under ``folder``. Merges shuffle only the deltas, not the base table."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BucketedTable(spark, folder, "employee_number")

    def read(self) -> DataFrame:
        """Return one row per employee, with all merged batches applied."""
        base_df = self._table.read()
        delta_paths = self._waiting().folders_in_use()
        if not delta_paths:
            return base_df
        delta_df = self._table.spark.read.schema(base_df.schema).parquet(*delta_paths)
        latest = history.get_latest_records(delta_df).repartition(
            self._buckets(), self._table.key
        )
        return history.merge_into_roster(base_df, latest)

    def start(self, extract: DataFrame, buckets: int | None = None) -> None:
        """Initialize the roster from an extract, unless it already exists."""
        if self._table.current() is not None:
            return
        buckets = buckets or estimate_partition_count(extract)
        initial_df = history.build_initial_roster(extract).repartition(
            buckets, self._table.key
        )
        self._table.replace(initial_df, buckets, merged={})

    def merge(self, changes: DataFrame, **fingerprints: str) -> None:
        """Atomically merge one batch of changes and record its ``fingerprints`` in the metadata."""
        deltas = self._waiting()
        previous = deltas.folders_in_use()
        with deltas.next_version(
            previous, merged=self._merged() | fingerprints
        ) as folder:
            write_parquet(history.get_latest_records(changes), folder, append=True)
        delta_bytes, total_bytes = (
            SharedPath(self._table.spark, folder).size()
            for folder in (deltas.root, self._table.require_current().folder)
        )
        batch_limit_reached = len(previous) + 1 >= MAX_WAITING_BATCHES
        if batch_limit_reached or delta_bytes > MAX_PENDING_RATIO * (
            total_bytes - delta_bytes
        ):
            self.compact()

    def compact(self) -> None:
        """Compact pending deltas into the base table without changing the result of ``read``."""
        if self._waiting().current() is not None:
            self._table.replace(self.read(), self._buckets(), merged=self._merged())

    def catch_up(
        self, changes: DataFrame, after_batch: Callable[[str], None] = log_batch
    ) -> None:
        """Merge a table of changes, one batch per calendar quarter of ``entered_at``.

        A rerun skips quarters that were already merged, but reprocesses any whose fingerprint has
        changed.
        """
        merged_fingerprints = self._merged()
        quarter_stats = changes.groupBy(*named_columns(quarter=ENTRY_QUARTER)).agg(
            *named_columns(
                fingerprint="concat(count(*), ':', sum(shiftright(xxhash64(change_id), 44)))",
                first_id="min(change_id)",
                last_id="max(change_id)",
            )
        )
        for quarter, fingerprint, first_id, last_id in sorted(quarter_stats.collect()):
            if merged_fingerprints.get(quarter) != fingerprint:
                # IDs increase roughly with time, so a range filter lets Parquet skip row groups.
                pruned = changes.where(f"change_id BETWEEN {first_id} AND {last_id}")
                self.merge(
                    pruned.where(f"{ENTRY_QUARTER} = '{quarter}'"),
                    **{quarter: fingerprint},
                )
                after_batch(quarter)

    def _waiting(self) -> VersionedFolder:
        """Return the pending delta folder. Its leading underscore hides it from table scans."""
        folder = self._table.require_current().folder
        return VersionedFolder(self._table.spark, f"{folder}/_waiting")

    def _buckets(self) -> int:
        return self._table.require_current().notes["buckets"]

    def _merged(self) -> dict[str, str]:
        return (self._waiting().current() or self._table.require_current()).notes[
            "merged"
        ]
