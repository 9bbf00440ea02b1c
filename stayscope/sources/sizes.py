"""Estimate DataFrame sizes from query plan statistics, without running a Spark job."""

from pyspark.sql import DataFrame

PARTITION_BYTES = 128 * 2**20

# Spark's limit on the number of buckets per table.
MAX_PARTITIONS = 100_000

# The planner reports an unknown size as several exabytes, scaled by the projected columns.
_UNKNOWN_SIZE_THRESHOLD = 2**55


def estimate_size_bytes(df: DataFrame) -> int | None:
    """Return the planner's size estimate for ``df`` in bytes, or ``None`` if it is unknown."""
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size if size < _UNKNOWN_SIZE_THRESHOLD else None


def fits_broadcast(df: DataFrame, min_threshold_bytes: int = 0) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold.

    ``min_threshold_bytes`` sets a lower bound on the threshold, unless broadcasts are disabled.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimate_size_bytes(df)
    return (
        size is not None
        and threshold >= 0
        and size <= max(threshold, min_threshold_bytes)
    )


def estimate_partition_count(
    df: DataFrame, partition_bytes: int = PARTITION_BYTES
) -> int:
    """Estimate a partition count for ``df``: one per ``partition_bytes``, at least one per core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(
        max((estimate_size_bytes(df) or 0) // partition_bytes, num_cores),
        MAX_PARTITIONS,
    )
