"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Whole-stage codegen on a 35-column row produces a method so large that JIT compilation takes many
# seconds or is skipped. Above this bytecode size, Spark falls back to several smaller methods.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "4000"}

# These settings only improve performance or reduce noise; they do not affect results.
RECOMMENDED_SETTINGS = {
    **WIDE_ROW_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Micro-batches and merges reuse the same generated code; cache it to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings, overridden by ``settings``."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("stayscope")
        .config(map=merged_settings)
        .getOrCreate()
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that small jobs do not leave executors idle.

    Waits for all actions to finish, then returns their results or raises the first error in
    submission order.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
