"""Running totals and gapless row numbers without a single-partition sort.

Both use a distributed prefix sum: split the rows into blocks, compute each block's offset from the
preceding blocks, and add that offset to the running total within the block.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.joins import lookup_join
from stayscope.sources.scratch import materialized

BLOCK_BITS = 16
HASH_BLOCKS = 4096


def with_running_totals(
    df: DataFrame,
    value_expr: str,
    order_by: str,
    group_keys: Sequence[str] = (),
    bits: int = 64,
) -> DataFrame:
    """Add the exclusive running sum (``total_before``) and ``total`` of ``value_expr`` per group.

    ``order_by`` is a ``bits``-bit integer that is unique within a group. Neither it nor the group
    keys may be null. Each block covers a range of 65,536 values, and block totals are summed
    recursively, so no window partition exceeds that many rows, regardless of the distribution.
    """
    if bits <= BLOCK_BITS:
        return df.selectExpr(
            "*",
            f"{_exclusive_running_sum(value_expr, order_by, group_keys)} AS total_before",
            f"sum({value_expr}) OVER ({_partition_by(group_keys)}) AS total",
        )
    block_col = f"block_{bits}"
    block_total_col = f"block_total_{bits}"
    block_keys = [*group_keys, block_col]
    # A non-nullable block column adds no null filter to the scan, so all levels reuse one shuffle.
    blocked_df = df.selectExpr(
        "*", f"coalesce(shiftright({order_by}, {BLOCK_BITS}), 0) AS {block_col}"
    )
    block_totals_df = blocked_df.groupBy(*block_keys).agg(
        F.expr(f"sum({value_expr}) AS {block_total_col}")
    )
    offsets_df = with_running_totals(
        block_totals_df, block_total_col, block_col, group_keys, bits - BLOCK_BITS
    )
    return blocked_df.join(offsets_df, block_keys, "left").selectExpr(
        *df.columns,
        f"total_before + {_exclusive_running_sum(value_expr, order_by, block_keys)} AS total_before",
        "total",
    )


def add_row_number_by_key(df: DataFrame, output_col: str, key: str) -> DataFrame:
    """Add a 1-based row number ordered by ``key``, a unique, non-null integer."""
    return with_running_totals(df, "1", key).selectExpr(
        *df.columns, f"total_before + 1 AS {output_col}"
    )


def add_row_number_by_hash(
    df: DataFrame, output_col: str, keys: Sequence[str]
) -> DataFrame:
    """Add a 1-based row number whose order depends only on ``keys``, which must form a unique key."""
    keys_sql = ", ".join(keys)
    blocked_df = df.selectExpr(
        "*", f"pmod(xxhash64({keys_sql}), {HASH_BLOCKS}) AS block"
    )
    return blocked_df.join(_block_offsets(blocked_df), "block").selectExpr(
        *df.columns,
        f"rows_before + row_number() OVER (PARTITION BY block ORDER BY {keys_sql}) AS {output_col}",
    )


def add_row_number_by_file_order(parquet_df: DataFrame, output_col: str) -> DataFrame:
    """Add a 1-based row number, by file name and row index, to data read directly from Parquet.

    File metadata determines the order, so the rows need no sort. They also need no shuffle unless
    there are too many files to broadcast their offsets.
    """
    blocked_df = parquet_df.selectExpr(
        "*", "_metadata.file_name AS block", "_metadata.row_index AS place"
    )
    offsets_df = materialized(_block_offsets(blocked_df))
    return lookup_join(
        blocked_df, offsets_df, ["block"], spread_by="block, place"
    ).selectExpr(*parquet_df.columns, f"rows_before + place + 1 AS {output_col}")


def with_list_position(report_df: DataFrame, *order_by: str) -> DataFrame:
    """Sort and number a report's rows in a single partition. Not for employee-level tables."""
    position_expr = (
        f"row_number() OVER (ORDER BY {', '.join(order_by)}) AS list_position"
    )
    return report_df.selectExpr("*", position_expr).orderBy("list_position")


def _block_offsets(df: DataFrame) -> DataFrame:
    block_sizes_df = df.groupBy("block").count()
    return block_sizes_df.selectExpr(
        "block", f"{_exclusive_running_sum('count', 'block')} AS rows_before"
    )


def _exclusive_running_sum(
    value_expr: str, order_by: str, group_keys: Sequence[str] = ()
) -> str:
    window = f"{_partition_by(group_keys)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    return f"sum({value_expr}) OVER ({window}) - {value_expr}"


def _partition_by(group_keys: Sequence[str]) -> str:
    return f"PARTITION BY {', '.join(group_keys)}" if group_keys else ""
