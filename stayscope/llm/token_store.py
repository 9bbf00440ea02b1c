"""Random-access storage for a corpus as a single stream of token ids in ``doc_id`` order.

A store is a folder of ``shards`` (see ``addressable_codes``) and a Parquet ``manifest`` that maps
each shard to its range of the stream. The manifest is written last; unlisted shards are ignored.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from stayscope.functions.expressions import named_columns
from stayscope.llm.addressable_codes import Shard, encode_shard
from stayscope.llm.ragged import Ragged
from stayscope.llm.task_files import (
    create_folder,
    open_file,
    write_content_addressed_file,
)
from stayscope.llm.tasks import Columns, split_batches, map_chunks, map_partitions
from stayscope.llm.tokenizing import TOKENIZING_CHUNK_BYTES, DocumentEncoder
from stayscope.operators.joins import lookup_join
from stayscope.operators.numbering import with_running_totals
from stayscope.sources.files import SharedPath
from stayscope.sources.scratch import materialized
from stayscope.sources.sizes import MAX_PARTITIONS, estimate_partition_count
from stayscope.sources.writing import write_parquet

# Soft limit: a shard is closed after the first chunk of documents that brings it to this size.
SHARD_TOKENS = 2**22
TOKENS_PER_READ = 2**20
INPUT_BYTES_PER_TASK = 16 * 2**20

_MANIFEST_SCHEMA = "shard string, start long, n_tokens long, n_docs long"


@dataclass(frozen=True)
class TokenStore:
    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        encoder: DocumentEncoder,
        shard_tokens: int = SHARD_TOKENS,
    ) -> "TokenStore":
        """Tokenize every ``text`` and write the ids to a new ``folder``, sorted by ``doc_id``.

        A null or empty text is stored as just the end token. Null document ids sort first, and rows
        with duplicate ids are all kept, ordered by text hash. Empty input produces an empty store.
        """
        spark = docs.sparkSession
        shards_uri = create_folder(spark, f"{folder}/shards")

        def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard_idx, (doc_ids, tokens) in enumerate(
                _tokenize_into_shards(batches, encoder, shard_tokens)
            ):
                yield {
                    "shard": [
                        write_content_addressed_file(
                            shards_uri, encode_shard(doc_ids, tokens), ".dac"
                        )
                    ],
                    "place": [(TaskContext.get().partitionId() << 24) + shard_idx],
                    "n_tokens": [len(tokens.values)],
                    "n_docs": [len(tokens)],
                }

        # Exact duplicates can go in any order; the source partition id lets range partitioning
        # split them.
        tie_breakers = named_columns(
            lot="xxhash64(text)", origin="spark_partition_id()"
        )
        texts = docs.selectExpr("CAST(doc_id AS long) AS doc_id", "text").select(
            "*", *tie_breakers
        )
        n_partitions = estimate_partition_count(docs, INPUT_BYTES_PER_TASK)
        sort_keys = ("doc_id", "lot", "origin")
        sorted_texts = texts.repartitionByRange(
            n_partitions, *sort_keys
        ).sortWithinPartitions(*sort_keys)
        schema = "shard string, place long, n_tokens long, n_docs long"
        shard_metadata = materialized(
            map_partitions(sorted_texts, write_shards, schema)
        )
        manifest = with_running_totals(
            shard_metadata, "n_tokens", "place", bits=48
        ).selectExpr("shard", "total_before AS start", "n_tokens", "n_docs")
        write_parquet(manifest, f"{folder}/manifest")
        return cls(spark, folder)

    def manifest(self) -> DataFrame:
        """Return each ``shard`` with its ``start`` token offset, ``n_tokens`` and ``n_docs``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` token offset, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers.
        """
        shards_uri = self._shards()
        manifest = self.manifest()

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with open_file(shards_uri, entry["shard"]) as file:
                    yield from _read_shard_documents(Shard(file), entry["start"])

        repartitioned = manifest.repartition(
            min(max(manifest.count(), 1), MAX_PARTITIONS)
        )
        return map_partitions(
            repartitioned,
            read_shards,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up the ``token_id`` at each ``position``, dropping out-of-range positions."""
        shards_uri = self._shards()

        def read_tokens(batch: pa.RecordBatch) -> Columns:
            ids = []
            for name, shard_rows in groupby(
                batch.to_pylist(), lambda row: row["shard"]
            ):
                with open_file(shards_uri, name) as file:
                    shard = Shard(file)
                    ids.extend(
                        int(shard.tokens(row["at"], row["at"] + 1)[0])
                        for row in shard_rows
                    )
            return {"position": batch["position"], "token_id": ids}

        buckets_expr = (
            f"sequence(start DIV {SHARD_TOKENS}, (start + n_tokens) DIV {SHARD_TOKENS})"
        )
        bucketed_shards = self.manifest().selectExpr(
            "*", f"explode({buckets_expr}) AS range"
        )
        bucketed_positions = positions.selectExpr(
            "position", f"position DIV {SHARD_TOKENS} AS range"
        )
        shard_offsets = (
            lookup_join(bucketed_positions, bucketed_shards, ["range"])
            .where("position >= start AND position < start + n_tokens")
            .selectExpr("shard", "position", "position - start AS at")
            .sortWithinPartitions("position")
        )
        return map_chunks(shard_offsets, read_tokens, "position long, token_id long")

    def _shards(self) -> str:
        return SharedPath(self.spark, f"{self.folder}/shards").absolute()


def _tokenize_into_shards(
    batches: Iterable[pa.RecordBatch], encoder: DocumentEncoder, shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Tokenize the batches and yield the document ids and tokens of each shard."""
    doc_ids, tokens = [], []
    for chunk in split_batches(batches, min(TOKENIZING_CHUNK_BYTES, 2 * shard_tokens)):
        doc_ids.append(chunk["doc_id"])
        tokens.append(encoder(chunk["text"]))
        if sum(len(part.values) for part in tokens) >= shard_tokens:
            yield pa.concat_arrays(doc_ids), Ragged.stack(tokens)
            doc_ids, tokens = [], []
    if tokens:
        yield pa.concat_arrays(doc_ids), Ragged.stack(tokens)


def _read_shard_documents(shard: Shard, shard_start: int) -> Iterator[Columns]:
    doc_ids, offsets = shard.documents()
    _, batch_starts = np.unique(offsets[:-1] // TOKENS_PER_READ, return_index=True)
    for start, end in pairwise([*batch_starts.tolist(), len(doc_ids)]):
        bounds = offsets[start : end + 1]
        ids = Ragged(shard.tokens(int(bounds[0]), int(bounds[-1])), bounds - bounds[0])
        yield {
            "doc_id": doc_ids[start:end],
            "start": shard_start + bounds[:-1],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
        }
