"""Direct file I/O from Spark tasks, in a folder shared by all executors."""

import uuid
from collections.abc import Iterable
from urllib.parse import quote

import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from stayscope.sources.executors import resolve_filesystem
from stayscope.sources.files import ManagedFolder


def create_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder that must not exist yet, and return its absolute URI for use in tasks."""
    return ManagedFolder(spark, folder).absolute()


def write_content_addressed_file(
    folder: str, content: Iterable[bytes | memoryview], suffix: str
) -> str:
    """Write a file named after its content hash, and return the file name.

    The file gets its final name only once it is complete. A retried task therefore writes either
    an identical file or a new one, and never modifies a file that a result refers to.
    """
    fs, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{uuid.uuid4().hex}.draft"
    hasher = xxhash.xxh3_128()
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for chunk in content:
            stream.write(chunk)
            hasher.update(chunk)
    name = hasher.hexdigest() + suffix
    fs.move(temp_path, f"{path}/{name}")
    return name


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    fs, path = _resolve_filesystem(folder)
    return fs.open_input_file(f"{path}/{name}")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return resolve_filesystem(quote(uri, safe="/:@"))
