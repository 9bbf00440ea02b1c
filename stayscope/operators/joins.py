"""Skew-aware joins between large tables.

Adaptive query execution (AQE) only splits a skewed join partition once it reaches hundreds of
megabytes, and never when the next step reuses the join's partitioning. Salting the skewed keys has
neither limitation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.sources.sizes import fits_broadcast

# Skewed keys are detected from a sample. Sampling affects partitioning, never the join result.
SAMPLE_ONE_IN = 100

# A key is skewed if its row count exceeds one share: this fraction of an average shuffle partition.
SHARES_PER_PARTITION = 4
MIN_SHARE_ROWS = 1000

# Salt buckets hash to arbitrary partitions, so they must be small to keep partitions balanced.
SALT_BUCKETS_PER_SHARE = 128


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    sampled: DataFrame | None = None,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup table with few rows per key, mitigating data skew.

    ``how`` is 'inner', 'left', 'left_semi' or 'left_anti'. ``lookup_df`` is broadcast if it is below
    Spark's broadcast threshold or ``broadcast_bytes``. Otherwise skewed keys are salted, and only
    the lookup rows for those keys are replicated. No job runs until the result is used.

    Rows are sampled and salted by a hash of ``spread_by``, ideally a unique column. Without it, all
    rows are counted and exact duplicates are distinguished by their source partition. To speed up
    skew detection, pass as ``sampled`` a DataFrame that has a similar key distribution and is
    cheaper to read than ``rows``.
    """
    return lookup_joins(
        rows, [lookup_df], join_keys, how, spread_by, sampled, broadcast_bytes
    )


def lookup_joins(
    rows: DataFrame,
    tables: Sequence[DataFrame],
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: str | None = None,
    sampled: DataFrame | None = None,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Perform a ``lookup_join`` with each of ``tables``, shuffling ``rows`` at most once."""
    join_keys, joined_df, large_tables = list(join_keys), rows, []
    for lookup_df in tables:
        if fits_broadcast(lookup_df, broadcast_bytes):
            # Without the hint the planner could still choose a shuffle, which would be unsalted.
            joined_df = joined_df.join(F.broadcast(lookup_df), join_keys, how)
        else:
            large_tables.append(lookup_df)
    if not large_tables:
        return joined_df
    dtypes = dict(rows.dtypes)
    key_hash = f"xxhash64({', '.join(f'try_cast({key} AS {dtypes[key]})' for key in join_keys)})"
    skewed_keys_df = F.broadcast(
        find_skewed_keys(rows if sampled is None else sampled, key_hash, spread_by)
    )

    def add_salt(df: DataFrame, salt_expr: str) -> DataFrame:
        with_buckets_df = df.selectExpr("*", f"{key_hash} AS _key").join(
            skewed_keys_df, "_key", "left"
        )
        return with_buckets_df.selectExpr(
            "* EXCEPT (_key, _slices)", f"{salt_expr} AS _salt"
        )

    num_buckets = "coalesce(_slices, 1)"
    salted_df = add_salt(
        joined_df,
        f"pmod(hash({spread_by or 'spark_partition_id(), *'}), {num_buckets})",
    )
    for lookup_df in large_tables:
        replicated_df = add_salt(lookup_df, f"explode(sequence(0, {num_buckets} - 1))")
        salted_df = salted_df.join(replicated_df, [*join_keys, "_salt"], how)
    return salted_df.drop("_salt")


def find_skewed_keys(
    df: DataFrame, key: str, sample_by: str | None = None
) -> DataFrame:
    """Return each skewed value (``_key``) of expression ``key`` and its salt count (``_slices``).

    The threshold scales with the table size, so the result always has fewer than four rows per
    shuffle partition. The result is deterministic.
    """
    sample_one_in = 1 if sample_by is None else SAMPLE_ONE_IN
    sample_df = (
        df
        if sample_by is None
        else df.where(f"pmod(xxhash64({sample_by}), {sample_one_in}) = 0")
    )
    counts_df = sample_df.selectExpr(f"{key} AS _key").groupBy("_key").count()
    num_shares = SHARES_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    threshold_df = counts_df.selectExpr(
        f"greatest(sum(count) / {num_shares}, {MIN_SHARE_ROWS} / {sample_one_in})"
    )
    num_buckets = F.ceil(
        SALT_BUCKETS_PER_SHARE * F.col("count") / threshold_df.scalar()
    ).cast("int")
    return counts_df.select("_key", num_buckets.alias("_slices")).where(
        f"_slices > {SALT_BUCKETS_PER_SHARE}"
    )


def join_employee_dimension(fact: DataFrame, employee: DataFrame) -> DataFrame:
    """Inner join the fact table to the employee dimension."""
    return lookup_join(fact, employee, ["employee_key"], spread_by="snapshot_id")
