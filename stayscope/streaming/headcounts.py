"""Compute per-department headcount and attrition deltas from the change feed.

The streaming state holds each employee's latest record, so it grows with the workforce and not with
the feed. It is keyed by small ranges of employee numbers: a batch loads only the affected ranges,
and Python is called once per range rather than once per employee.
"""

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState

from stayscope.functions.text import canonical
from stayscope.operators.history import filter_valid_changes
from stayscope.sources.executors import ship_library

RANGE_BITS = 13

_RECORD_TYPES = {
    "employee_number": "bigint",
    "instant": "bigint",
    "change_id": "bigint",
    "department": "string",
    "has_left": "boolean",
}
_COUNT_TYPES = {
    "department": "string",
    "employees": "bigint",
    "attrition_yes": "bigint",
}

# Wall-clock microseconds. Converting with the session time zone could reorder two changes.
_EFFECTIVE_MICROS_SQL = """CAST(1000000 * extract(SECOND FROM effective_at) AS bigint) + 60000000L
    * (minute(effective_at) + 60 * (hour(effective_at) + 24L * unix_date(date(effective_at))))"""


def stream_headcount_deltas(changes: DataFrame) -> DataFrame:
    """Return a stream of deltas to each ``department``'s ``employees`` and ``attrition_yes``."""
    ship_library(changes.sparkSession)
    records = filter_valid_changes(changes).selectExpr(
        "employee_number",
        f"{_EFFECTIVE_MICROS_SQL} AS instant",
        "change_id",
        f"{canonical('department')} AS department",
        f"{canonical('attrition')} <=> 'yes' AS has_left",
        f"shiftright(employee_number, {RANGE_BITS}) AS number_range",
    )
    return (
        records.mapInPandas(_keep_latest_per_batch, records.schema)
        .groupBy("number_range")
        .applyInPandasWithState(
            _update_range_state,
            outputStructType=", ".join(
                f"{name} {dtype}" for name, dtype in _COUNT_TYPES.items()
            ),
            stateStructType=", ".join(
                f"{name} array<{dtype}>" for name, dtype in _RECORD_TYPES.items()
            ),
            outputMode="append",
            timeoutConf="NoTimeout",
        )
    )


def _keep_latest_per_batch(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each employee's latest record per Arrow batch, so hot keys don't skew the shuffle."""
    for pdf in parts:
        sorted_pdf = pdf.sort_values(["instant", "change_id"])
        yield sorted_pdf.drop_duplicates("employee_number", keep="last")


def _update_range_state(
    _: tuple, parts: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    latest_by_employee = (
        {record[0]: record for record in zip(*state.get)} if state.exists else {}
    )
    deltas = Counter()
    for pdf in parts:
        for record in zip(*(pdf[name].tolist() for name in _RECORD_TYPES)):
            previous = latest_by_employee.get(record[0])
            if previous is None or record[1:3] > previous[1:3]:
                latest_by_employee[record[0]] = record
                deltas[record[3:]] += 1
                if previous is not None:
                    deltas[previous[3:]] -= 1
    state.update(tuple(map(list, zip(*latest_by_employee.values()))))
    delta_rows = [
        (department, n, n * has_left)
        for (department, has_left), n in deltas.items()
        if n
    ]
    if delta_rows:
        yield pd.DataFrame(delta_rows, columns=list(_COUNT_TYPES))
