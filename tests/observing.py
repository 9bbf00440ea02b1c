"""Test helpers for counting the rows Spark reads and writes within a block of code."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import SparkSession


@dataclass
class RowMetrics:
    read: int = 0
    written: int = 0
    shuffled: int = 0
    shuffled_bytes: int = 0
    # Rows written by tasks that first buffered data in memory, e.g. for a sort.
    buffered: int = 0


@contextmanager
def rows_moved(spark: SparkSession) -> Iterator[RowMetrics]:
    """Yield aggregated task metrics for the block, populated when the block exits."""
    log_path = _event_log(spark)
    start_offset = log_path.stat().st_size
    totals = RowMetrics()
    yield totals
    with _event_log(spark).open("rb") as events:
        events.seek(start_offset)
        for line in events:
            if line.startswith(b'{"Event":"SparkListenerTaskEnd"'):
                metrics = json.loads(line)["Task Metrics"]
                totals.read += metrics["Input Metrics"]["Records Read"]
                totals.written += metrics["Output Metrics"]["Records Written"]
                totals.shuffled += metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ]
                totals.shuffled_bytes += metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ]
                if metrics["Peak Execution Memory"]:
                    totals.buffered += metrics["Output Metrics"]["Records Written"]


def _event_log(spark: SparkSession) -> Path:
    """Wait for the listener bus to drain, then return the session's event log path."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return next(Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress"))
