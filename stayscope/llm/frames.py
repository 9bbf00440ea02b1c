"""DataFrame helpers for tables with large rows, using only built-in Spark functions."""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.operators.joins import lookup_join
from stayscope.sources.scratch import materialized
from stayscope.sources.sizes import estimate_size_bytes

# The minimum input that justifies a task's startup overhead, and Spark's minimum scan split size.
MIN_TASK_BYTES, MIN_SPLIT_BYTES = 2**19, 4 * 2**20

# Broadcast materialized tables up to this size when that avoids a much larger shuffle.
MAX_BROADCAST_BYTES = 8 * 2**20


def temp_column_name() -> str:
    """Generate a temporary column name that won't collide with the caller's columns."""
    return f"column_{uuid.uuid4().hex}"


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a DataFrame that is too small for its scan to use all available cores."""
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        size_bytes is None
        or not 2 * MIN_TASK_BYTES <= size_bytes < cores * MIN_SPLIT_BYTES
    ):
        return df
    return df.repartition(min(cores, size_bytes // MIN_TASK_BYTES))


def join_materialized(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str,
    spread_by: str | None = None,
) -> DataFrame:
    """Run ``lookup_join`` on large rows, materializing ``lookup_df`` first so its size is known."""
    materialized_df = materialized(lookup_df)
    return lookup_join(
        df,
        materialized_df,
        join_keys,
        how,
        spread_by,
        broadcast_bytes=MAX_BROADCAST_BYTES,
    )
