"""Store web pages in WARC files, with an index of all captures sorted by URL key and timestamp.

Each task writes archives and one sorted run of index entries per archive. An external merge then
builds the index: the entries are range-partitioned into partitions of bounded size, each holding a
slice of every run, and a loser tree merges the slices. Read in order, the partitions form the index.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby, pairwise
from operator import itemgetter
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions.expressions import named_columns
from stayscope.llm import warc_records
from stayscope.llm.frames import join_materialized, ensure_parallelism
from stayscope.llm.loser_tree import merge_runs
from stayscope.llm.task_files import (
    create_folder,
    open_file,
    write_content_addressed_file,
)
from stayscope.llm.tasks import CHUNK_BYTES, Columns, split_batches, map_partitions
from stayscope.llm.warc_records import RESPONSE, REVISIT, Capture, Record
from stayscope.operators.joins import lookup_join
from stayscope.sources.files import SharedPath
from stayscope.sources.scratch import materialized
from stayscope.sources.sizes import MAX_PARTITIONS, PARTITION_BYTES
from stayscope.sources.writing import write_parquet

# Roll over to a new archive when either limit is reached.
ARCHIVE_BYTES = 2**30
ARCHIVE_CAPTURES = 100_000
CAPTURES_PER_MERGE = 250_000

_ENTRY_SCHEMA = (
    "url_key string, date string, page_id long, record_type string, payload_digest string, "
    "archive string, offset long, length long"
)
_INDEX_SCHEMA = f"{_ENTRY_SCHEMA}, index_order long"
_RECORD_SCHEMA = (
    "page_id long, url string, record_type string, payload_digest string, refers_to long, "
    "payload binary, index_order long"
)

# Archive and offset break ties for a total order, and let a skewed URL span several partitions.
_SORT_COLUMNS = ("url_key", "date", "archive", "offset")


@dataclass(frozen=True)
class WebArchive:
    """A folder of ``archives`` and their Parquet ``index``. Unindexed records are ignored."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        pages: DataFrame,
        folder: str,
        captured_at: Column | None = None,
        min_revisit_bytes: int = 0,
        archive_bytes: int = ARCHIVE_BYTES,
    ) -> "WebArchive":
        """Write a record for each row's ``page_id``, ``url`` and ``html`` to a new ``folder``.

        Payloads of at least ``min_revisit_bytes`` are deduplicated: the capture with the smallest
        id and its exact duplicate rows are written as responses, and the others as revisits. Null
        ids sort last, null html becomes empty, a null URL becomes 'about:blank', and a missing
        ``captured_at`` defaults to the Unix epoch. Empty input produces an empty index.
        """
        spark = pages.sparkSession
        archive_dir = create_folder(spark, f"{folder}/archives")
        seconds = F.lit(None) if captured_at is None else F.unix_seconds(captured_at)
        capture = F.struct(
            F.col("page_id").cast("long").alias("page_id"),
            F.col("url").alias("url"),
            F.coalesce(seconds, F.lit(0)).cast("long").alias("seconds"),
        )
        captures = ensure_parallelism(
            pages.select(
                capture.alias("capture"),
                *named_columns(payload="binary(coalesce(html, ''))"),
            )
        ).selectExpr("*", "unhex(sha1(payload)) AS sha1")
        original_expr = "min_by(capture, struct(capture.page_id IS NULL, capture))"
        originals = (
            captures.where(f"length(payload) >= {min_revisit_bytes}")
            .groupBy("sha1")
            .agg(*named_columns(original=original_expr, copies="count(*)"))
            .where("copies > 1")
            .drop("copies")
        )
        joined = join_materialized(
            captures, originals, ["sha1"], "left", spread_by="capture"
        )

        def write_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            row_iter = (
                row for chunk in split_batches(batches) for row in chunk.to_pylist()
            )
            for first_row in row_iter:
                yield _write_archive(
                    archive_dir, chain([first_row], row_iter), archive_bytes
                )

        runs = materialized(
            map_partitions(joined, write_archives, f"{_ENTRY_SCHEMA}, run_order int")
        )
        write_parquet(merge_capture_runs(runs), f"{folder}/index")
        return cls(spark, folder)

    def index(self) -> DataFrame:
        """Return each capture and its record location. ``index_order`` gives the sort order."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def history(self, url: str) -> DataFrame:
        """Return the index entries for a URL, oldest first. The scan prunes other key ranges."""
        key = warc_records.url_key(Capture(None, url, 0).target)
        return self.index().where(F.col("url_key") == key).orderBy("index_order")

    def records(self, entries: DataFrame | None = None) -> DataFrame:
        """Read and verify the records for the given index ``entries`` (all by default)."""
        entries = self.index() if entries is None else entries
        archive_dir = SharedPath(self.spark, f"{self.folder}/archives").absolute()
        total_bytes = entries.selectExpr("coalesce(sum(length), 0)").first()[0]
        num_partitions = max(
            total_bytes // PARTITION_BYTES, self.spark.sparkContext.defaultParallelism
        )
        locations = (
            entries.select("archive", "offset", "length", "index_order")
            .repartitionByRange(
                min(num_partitions, MAX_PARTITIONS), "archive", "offset"
            )
            .sortWithinPartitions("archive", "offset")
        )
        return map_partitions(
            locations,
            lambda batches: _read_records(archive_dir, batches),
            _RECORD_SCHEMA,
        )


def with_full_payloads(records: DataFrame, **payload_exprs: str) -> DataFrame:
    """Replace ``payload`` by ``facts`` about it, such as ``html='CAST(payload AS string)'``.

    A revisit gets the facts of the response that it refers to, or nulls if that is not among the
    ``records``.
    """
    projected = materialized(
        records.select("*", *named_columns(**payload_exprs)).drop("payload")
    )
    responses = projected.where(F.col("record_type") == RESPONSE)
    revisits = projected.where(F.col("record_type") == REVISIT).drop(*payload_exprs)
    digest_lookup = responses.select("payload_digest", *payload_exprs).dropDuplicates(
        ["payload_digest"]
    )
    resolved = lookup_join(
        revisits, digest_lookup, ["payload_digest"], "left", spread_by="index_order"
    )
    return responses.unionByName(resolved)


def merge_capture_runs(
    runs: DataFrame, captures_per_merge: int = CAPTURES_PER_MERGE
) -> DataFrame:
    """Merge runs of index entries, each already sorted by ``run_order`` within its ``archive``."""
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(-(-runs.count() // captures_per_merge), parallelism)
    slices = runs.repartitionByRange(
        num_partitions, *_SORT_COLUMNS
    ).sortWithinPartitions("archive", "run_order")
    return map_partitions(slices, _merge_range, _INDEX_SCHEMA)


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    if not (input_batches := list(batches)):
        return
    entries = pa.concat_batches(input_batches)
    keys = list(
        zip(*(entries[name].to_pylist() for name in _SORT_COLUMNS), range(len(entries)))
    )
    run_ends = pc.run_end_encode(entries["archive"]).run_ends.to_pylist()
    runs = [keys[start:end] for start, end in pairwise([0, *run_ends])]
    merged = entries.take([key[-1] for key in merge_runs(runs)])
    start_index = TaskContext.get().partitionId() << 32
    columns = dict(zip(merged.column_names, merged.columns))
    yield columns | {"index_order": range(start_index, start_index + len(merged))}


def _write_archive(
    folder: str, rows: Iterator[dict[str, Any]], byte_limit: int
) -> Columns:
    """Write ``rows`` until the archive is full, and return its sorted run of index entries."""
    entries = []

    def iter_gzip_members() -> Iterator[bytes]:
        offset = 0
        for row in rows:
            capture = Capture(**row["capture"])
            digest = warc_records.base32(row["sha1"])
            if not entries:
                yield (warcinfo := warc_records.build_warcinfo_record(capture))
                offset = len(warcinfo)
            is_revisit = row["original"] not in (None, row["capture"])
            original = Capture(**row["original"]) if is_revisit else None
            yield (
                member := warc_records.build_capture_record(
                    capture, row["payload"], digest, original
                )
            )
            entries.append(
                {
                    "url_key": warc_records.url_key(capture.target),
                    "date": capture.date,
                    "page_id": capture.page_id,
                    "record_type": REVISIT if is_revisit else RESPONSE,
                    "payload_digest": digest,
                    "offset": offset,
                    "length": len(member),
                }
            )
            offset += len(member)
            if offset >= byte_limit or len(entries) >= ARCHIVE_CAPTURES:
                return

    archive_name = write_content_addressed_file(folder, iter_gzip_members(), ".warc.gz")
    entries.sort(key=itemgetter("url_key", "date", "offset"))
    run = {column: [entry[column] for entry in entries] for column in entries[0]}
    return run | {
        "archive": [archive_name] * len(entries),
        "run_order": range(len(entries)),
    }


def _read_records(folder: str, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    column_names = (*Record._fields, "index_order")
    buffer = []
    buffered_bytes = 0
    locations = (location for batch in batches for location in batch.to_pylist())
    for archive, archive_locations in groupby(locations, itemgetter("archive")):
        with open_file(folder, archive) as file:
            for location in archive_locations:
                record = warc_records.parse_record(
                    file.read_at(location["length"], location["offset"])
                )
                buffer.append((*record, location["index_order"]))
                buffered_bytes += location["length"] + len(record.payload or b"")
                if buffered_bytes >= CHUNK_BYTES:
                    yield dict(zip(column_names, zip(*buffer)))
                    buffer, buffered_bytes = [], 0
    if buffer:
        yield dict(zip(column_names, zip(*buffer)))
