"""Versioned storage with atomic overwrites.

Overwriting a Parquet folder deletes the old files first, so a failed job loses the data and a
merge cannot read the table that it replaces. Here each write goes to a new numbered folder, and a
commit marker written last makes that folder the current version. Assumes a single writer.
"""

import json
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stayscope.functions.expressions import literal
from stayscope.session import WIDE_ROW_SETTINGS, default_settings
from stayscope.sources.files import ManagedFolder, SharedPath
from stayscope.sources.writing import write_parquet

COMMIT_MARKER = "_COMPLETE"


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def version_number(folder: str) -> int:
    return int(folder.rpartition("/v")[2])


class Version(NamedTuple):
    """A committed version's folder and commit metadata."""

    folder: str
    notes: dict[str, Any]


class VersionedFolder:
    """Numbered version folders under ``root``. The latest committed version is current.

    A long-running job deletes its own superseded versions, except the previous one, which queries
    may still be reading. Versions from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._written: dict[str, ManagedFolder] = {}

    def current(self) -> Version | None:
        for folder in map(self._folder, reversed(self._numbers())):
            if SharedPath(self.spark, f"{folder}/{COMMIT_MARKER}").exists():
                return Version(folder, self.notes_of(folder))
        return None

    def notes_of(self, folder: str) -> dict[str, Any]:
        return json.loads(
            SharedPath(self.spark, f"{folder}/{COMMIT_MARKER}").read_text()
        )

    def folders_in_use(self) -> list[str]:
        """Return the folders that the current version extends, followed by its own folder."""
        version = self.current()
        if version is None:
            return []
        return [*map(self._folder, version.notes.get("extends", ())), version.folder]

    def require_current(self) -> Version:
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self.root}")
        return version

    @contextmanager
    def next_version(
        self, extends: Sequence[str] = (), **metadata: Any
    ) -> Iterator[str]:
        """Yield an empty version folder and commit it with ``metadata`` if the block succeeds.

        The new version supersedes all earlier folders except those listed in ``extends``.
        """
        previous_folders = self.folders_in_use() if self._written else []
        path = self._folder(max(self._numbers(), default=0) + 1)
        folder = ManagedFolder(self.spark, path)
        yield path
        temp_marker = SharedPath(self.spark, f"{path}/{COMMIT_MARKER}.draft")
        temp_marker.write_text(
            json.dumps(metadata | {"extends": list(map(version_number, extends))})
        )
        temp_marker.move_to(SharedPath(self.spark, f"{path}/{COMMIT_MARKER}"))
        for superseded in self._written.keys() - {*previous_folders, *extends}:
            self._written.pop(superseded).remove()
        self._written[path] = folder

    def _folder(self, number: int) -> str:
        return f"{self.root}/v{number:06d}"

    def _numbers(self) -> list[int]:
        names = SharedPath(self.spark, self.root).names()
        return sorted(int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name))


class VersionedTable(VersionedFolder):
    """A Parquet table that is overwritten atomically.

    Reading it before the first write is an error, unless ``initially`` gives the schema of the
    empty table to return.
    """

    def __init__(self, spark: SparkSession, root: str, initially: str | None = None):
        super().__init__(spark, root)
        self._initial_schema = initially

    def replace(self, df: DataFrame, **metadata: Any) -> None:
        """Overwrite the table with ``df``, which may itself be derived from this table."""
        with self.next_version(schema=df.schema.jsonValue(), **metadata) as folder:
            write_parquet(df, folder, append=True)

    def read(self) -> DataFrame:
        if self._initial_schema is not None and self.current() is None:
            return empty_table(self.spark, self._initial_schema)
        version = self.require_current()
        schema = StructType.fromJson(version.notes["schema"])
        return self.spark.read.schema(schema).parquet(version.folder)


class BucketedTable(VersionedFolder):
    """A versioned table that is bucketed by ``key``, so a join on that key doesn't shuffle it.

    Spark keeps bucketing metadata only in its catalog, so each version is briefly registered under
    a temporary table name.
    """

    def __init__(self, spark: SparkSession, root: str, key: str):
        super().__init__(spark, SharedPath(spark, root).absolute())
        self.key = key

    def replace(self, df: DataFrame, num_buckets: int, **metadata: Any) -> None:
        """Overwrite with ``df``. Writes one file per bucket if partitions align with buckets."""
        with (
            self.next_version(
                columns=df.schema.toDDL(), buckets=num_buckets, **metadata
            ) as folder,
            self._passing_name() as name,
            default_settings(self.spark, WIDE_ROW_SETTINGS),
        ):
            df.write.bucketBy(num_buckets, self.key).saveAsTable(
                name, format="parquet", path=folder
            )

    def read(self) -> DataFrame:
        folder, metadata = self.require_current()
        with self._passing_name() as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({metadata['columns']}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {metadata['buckets']} BUCKETS"
                f" LOCATION {literal(folder)}"
            )
            return self.spark.table(name)

    @contextmanager
    def _passing_name(self) -> Iterator[str]:
        name = f"stayscope_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            # The table is external, so this drops the catalog entry and keeps the data files.
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
