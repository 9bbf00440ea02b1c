"""Helpers for shipping this library to executors and opening shared files from them."""

import io
import uuid
import zipfile
from pathlib import Path
from threading import Lock
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

import stayscope
from stayscope.sources.files import SharedPath
from stayscope.sources.scratch import new_scratch_path

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_applications_with_library: set[str] = set()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package_dir = Path(stayscope.__file__).parent
    with _ship_lock:
        # If the package is not a directory, spark-submit has already distributed it as an archive.
        if sc.applicationId in _applications_with_library or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        zip_path = SharedPath(
            spark, f"{new_scratch_path(spark, 'code')}/stayscope-{uuid.uuid4().hex}.zip"
        )
        zip_path.write_bytes(buffer.getvalue())
        sc.addPyFile(zip_path.absolute())
        _applications_with_library.add(sc.applicationId)


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path for a percent-encoded Hadoop URI."""
    # Hadoop leaves non-ASCII characters unescaped, which Arrow rejects.
    scheme, _, rest = quote(uri, safe="/:@%").partition(":")
    return FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")
