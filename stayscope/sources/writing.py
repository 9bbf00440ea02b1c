"""Parquet write utilities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from stayscope.session import WIDE_ROW_SETTINGS, default_settings


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    append: bool = False,
    partition_by: Sequence[str] = (),
    folders_per_task: int | None = None,
    **options: str,
) -> None:
    """Write ``df`` to a new Parquet folder, or append to an existing one. Never overwrites.

    With ``partition_by``, Spark sorts each task's rows, which may spill to disk. If each task
    writes only a few partitions, set ``folders_per_task`` to use concurrent writers instead.
    """
    settings = dict(WIDE_ROW_SETTINGS)
    if folders_per_task:
        # Spark falls back to sorting as soon as it has this many files open.
        settings["spark.sql.maxConcurrentOutputFileWriters"] = str(folders_per_task + 1)
    writer = df.write.mode("append" if append else "errorifexists").options(**options)
    with default_settings(df.sparkSession, settings):
        writer.partitionBy(*partition_by).parquet(path)
