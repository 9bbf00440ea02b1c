"""Read CSV exports as lines of text, from a folder of files or from an archive table."""

from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stayscope.session import default_settings
from stayscope.sources.compression import read_decompressed_chunks
from stayscope.sources.executors import ship_library

LINES_PER_PART = 100_000

# Validating a line costs far more than reading it, so use splits smaller than the default 128 MB.
SPLIT_SIZE = "32m"

_LINE_TEXT = (
    r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text"
)


class Exports(NamedTuple):
    """CSV lines and per-file headers, both with ``source_file`` and ``line_text`` columns.

    ``lines`` also includes the headers when the scan cannot identify each file's first line.
    """

    lines: DataFrame
    headers: DataFrame


@contextmanager
def open_export_files(spark: SparkSession, folder: str) -> Iterator[Exports]:
    """Read all plain or compressed files under ``folder``, for use inside the ``with`` block.

    Lines end in LF or CRLF, and large files are read in splits. To get the headers, tasks open each
    file and read only up to the first newline.
    """
    ship_library(spark)
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": SPLIT_SIZE}):
        path_expr = "_metadata.file_path AS source_file"
        text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
        files_df = spark.read.load(
            folder, "binaryFile", recursiveFileLookup=True
        ).selectExpr(path_expr)
        first_lines_df = files_df.mapInArrow(
            _read_first_lines, "source_file string, line binary"
        )
        headers_df = first_lines_df.selectExpr("source_file", "string(line) AS value")
        yield Exports(
            text_df.selectExpr(path_expr, _LINE_TEXT),
            headers_df.selectExpr("source_file", _LINE_TEXT),
        )


def _read_first_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lines = pa.array(
            map(_read_first_line, batch["source_file"].to_pylist()), pa.binary()
        )
        yield batch.append_column("line", lines)


def _read_first_line(uri: str) -> bytes:
    """Return the file's first line without a byte-order mark, matching Spark's text reader."""
    parts = []
    with closing(read_decompressed_chunks(uri)) as chunks:
        for chunk in chunks:
            head, newline, _ = chunk.partition(b"\n")
            parts.append(head)
            if newline:
                break
    return b"".join(parts).removeprefix(BOM_UTF8)


def read_archived_exports(archive_df: DataFrame) -> Exports:
    """Read a table of ``file_id``, ``line_no`` and ``line_text`` as exports, without unpacking."""
    lines_df = archive_df.withColumnRenamed("file_id", "source_file")
    return Exports(lines_df.where("line_no > 1"), lines_df.where("line_no = 1"))


def unpack_archive(
    archive_df: DataFrame, folder: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Restore archived exports as CSV files under ``file_id=<id>/part=<n>/`` in a new folder.

    Each file is written by one task, so large exports are split into files that repeat the header.
    An export with a missing header gets an empty first line.
    """
    records_df = archive_df.where("line_no > 1").selectExpr(
        "*", f"line_no DIV {lines_per_part} AS part"
    )
    headers_df = (
        records_df.select("file_id", "part")
        .distinct()
        .join(archive_df.where("line_no = 1"), "file_id", "left")
        .selectExpr(
            "file_id", "1L AS line_no", "coalesce(line_text, '') AS line_text", "part"
        )
    )
    (
        records_df.unionByName(headers_df)
        .repartition("file_id", "part")
        .sortWithinPartitions("file_id", "part", "line_no")
        .drop("line_no")
        .write.partitionBy("file_id", "part")
        .text(folder, lineSep="\r\n")
    )


def archive_file_id(source_file: str = "source_file") -> str:
    """Return SQL that extracts ``file_id`` from the path of an ``unpack_archive`` output file."""
    pattern = "/file_id=(-?[0-9]+)/part=[0-9]+/[^/]+$"
    return f"CAST(regexp_extract({source_file}, '{pattern}') AS bigint)"
