"""Skew-tolerant detection of state changes per key over time (gaps and islands).

A window partitioned only by key would send all of a key's rows to one task. Instead, rows are
partitioned by key and hour and processed in parallel. Only the boundary rows, at most three per
hour, are then shuffled by key to resolve runs that span multiple hours.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.functions.expressions import struct


def find_state_run_starts(
    df: DataFrame,
    key: str,
    time_col: str,
    state_columns: Sequence[str],
    extra_columns: Sequence[str] = (),
    tie_break: str | None = None,
) -> DataFrame:
    """Return the first row of each run of consecutive rows with equal ``state_columns`` (null-safe).

    ``key`` and ``time_col`` must not be null. Rows are deduplicated on that pair, keeping the highest
    ``tie_break``; without a ``tie_break`` the pair must already be unique. Two columns are added:

    - ``previous``: the ``state_columns`` and ``extra_columns`` of the row before the run, or null;
    - ``run_end``: the time at which the key's next run starts, or null.
    """
    tracked_struct = struct([*state_columns, *extra_columns])
    state_changed = " OR ".join(
        f"NOT {column} <=> previous.{column}" for column in state_columns
    )
    order_by = f"{time_col}, {tie_break}" if tie_break else time_col
    hour_window = f"OVER (PARTITION BY {key}, day, hour ORDER BY {order_by})"
    key_window = f"OVER (PARTITION BY {key} ORDER BY {time_col})"
    output_columns = [*df.columns, "previous", "run_end"]

    bucketed_df = df.selectExpr(
        "*", f"CAST({time_col} AS date) AS day", f"hour({time_col}) AS hour"
    )
    if tie_break:
        superseded_expr = f"lead({time_col}) {hour_window} <=> {time_col} AS overruled"
        bucketed_df = bucketed_df.selectExpr("*", superseded_expr).where(
            "NOT overruled"
        )
    candidates_df = (
        bucketed_df.selectExpr(
            "*",
            f"lag({tracked_struct}) {hour_window} AS previous",
            f"lead({time_col}) {hour_window} IS NULL AS closes_hour",
        )
        .where(f"previous IS NULL OR closes_hour OR {state_changed}")
        .selectExpr(
            "*", f"lead(IF({state_changed}, {time_col}, NULL)) {hour_window} AS run_end"
        )
    )
    is_resolved = "previous IS NOT NULL AND run_end IS NOT NULL"

    # The first row of each hour takes ``previous`` from the last row of the preceding hour. Even if
    # it only continues that run, it can still supply the run's end time.
    boundary_df = (
        candidates_df.where(f"NOT ({is_resolved})")
        .selectExpr(
            *df.columns,
            f"coalesce(previous, lag({tracked_struct}) {key_window}) AS previous",
            "run_end",
        )
        .selectExpr("*", f"previous IS NULL OR {state_changed} AS starts_run")
        .where("starts_run OR run_end IS NOT NULL")
        .selectExpr(
            "* EXCEPT (run_end)",
            f"coalesce(run_end, lead(IF(starts_run, {time_col}, run_end)) {key_window}) AS run_end",
        )
        .where("starts_run")
    )
    return (
        candidates_df.where(is_resolved)
        .selectExpr(*output_columns)
        .union(boundary_df.selectExpr(*output_columns))
    )
