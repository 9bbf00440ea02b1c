"""Intermediate results that outlive an executor, kept under ``spark.checkpoint.dir``.

They all lie in one folder that the application makes there, and that is removed when it ends.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.files import ManagedFolder
from stayscope.sources.writing import write_parquet

_application_folders: dict[str, str] = {}


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stayscope-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path for results that are read after the job returns."""
    root = get_scratch_root(spark)
    if root not in _application_folders:
        path = f"{root}/stayscope-{uuid.uuid4().hex}"
        ManagedFolder(spark, path).remove_at_exit()
        _application_folders[root] = path
    return f"{_application_folders[root]}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def working_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a unique scratch path that is deleted when the ``with`` block exits."""
    path = new_scratch_path(spark, purpose)
    folder = ManagedFolder(spark, path)
    try:
        yield f"{path}/work"
    finally:
        folder.remove()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet so that downstream steps can reuse an expensive result.

    Unlike a checkpoint, a written table gives the planner accurate size statistics, so it is
    broadcast exactly when it is small enough.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "summary")
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)
