"""Pack tokenized documents into training sequences with little padding.

A document is split only if it exceeds the sequence length, or if the corpus has too few short
documents to fill the gaps. Packing is planned once for the whole corpus from a histogram of piece
lengths. Each piece is then assigned a slot by its rank among pieces of the same length.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import named_columns
from stayscope.llm.bin_slack import (
    PackingPattern,
    generate_packing_patterns,
    plan_packing,
)
from stayscope.llm.frames import ensure_parallelism
from stayscope.llm.ragged import Ragged
from stayscope.llm.tasks import Columns, map_chunks
from stayscope.llm.tokenizing import TOKENIZING_CHUNK_BYTES, DocumentEncoder
from stayscope.sources.scratch import materialized

CAPACITY = 2048
MAX_PADDING = 0.01

# Number of hash buckets in which pieces of the same length are ranked independently.
RANK_BLOCKS = 4096

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "copies",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = CAPACITY,
    max_padding: float = MAX_PADDING,
    **summary_exprs: str,
) -> DataFrame:
    """Split and pack documents with at most ``max_padding``, excluding the last sequence.

    Combines ``split_into_pieces`` and ``pack_pieces``. If packing whole pieces exceeds the padding
    limit, the texts are tokenized again and split as the plan requires. Any ``summary_exprs``, such
    as ``checksum='crc32(ids)'``, are computed and replace the ``ids`` column.
    """

    def build_pieces(splits: Mapping[int, Sequence[int]] | None = None) -> DataFrame:
        pieces = split_into_pieces(docs, encoder, capacity, splits)
        return _materialize_pieces(
            pieces.select("*", *named_columns(**summary_exprs)).drop("ids")
            if summary_exprs
            else pieces
        )

    whole_pieces = build_pieces()
    splits, patterns = plan_packing(
        _length_histogram(whole_pieces), capacity, max_padding
    )
    return _assign_slots(build_pieces(splits) if splits else whole_pieces, patterns)


def split_into_pieces(
    docs: DataFrame,
    encoder: DocumentEncoder,
    capacity: int = CAPACITY,
    splits: Mapping[int, Sequence[int]] | None = None,
) -> DataFrame:
    """Tokenize each ``text``, split it every ``capacity`` tokens, and apply any planned ``splits``.

    Each piece has a ``doc_id``, its token offset in the document (``start``), its ``length``, the
    document's token count (``doc_tokens``), and its ``ids`` as little-endian unsigned 32-bit
    integers. Null or empty text yields one piece containing only the end token. Every row is
    processed, even if its ``doc_id`` is null or duplicated.
    """

    def split_batch(batch: pa.RecordBatch) -> Columns:
        ids = encoder(batch["text"])
        pieces = Ragged.of_lengths(
            ids.values, _piece_lengths(ids.lengths, capacity, splits)
        )
        doc_indices = (
            np.searchsorted(ids.offsets, pieces.offsets[:-1], side="right") - 1
        )
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "start": pieces.offsets[:-1] - ids.offsets[doc_indices],
            "length": pieces.lengths,
            "doc_tokens": ids.lengths[doc_indices],
            "ids": pieces.to_binary(),
        }

    schema = "doc_id long, start long, length long, doc_tokens long, ids binary"
    texts = ensure_parallelism(docs.select("doc_id", "text"))
    return map_chunks(texts, split_batch, schema, TOKENIZING_CHUNK_BYTES)


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` at which its ``length`` fits.

    Sequence ids are consecutive from 0, and each sequence is filled contiguously from offset 0.
    Other columns are passed through. Pieces of equal length are ordered by a row hash, so the
    result is independent of partitioning. Duplicate rows are each packed, and empty input produces
    empty output.
    """
    stored_pieces = _materialize_pieces(pieces.drop("sequence_id", "offset"))
    return _assign_slots(
        stored_pieces,
        generate_packing_patterns(_length_histogram(stored_pieces), capacity),
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Return one row per sequence with its padded ``ids``, ``n_tokens`` and ``pieces`` layout.

    A sequence is padded to ``capacity`` unless its length is a power of two.
    """
    pad_hex = pad_id.to_bytes(4, "little").hex()
    padded_size = f"IF(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    concatenated_ids = "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids))"
    sorted_parts = (
        "sort_array(collect_list(struct(offset, length, doc_id, start, ids)))"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(*named_columns(n_tokens="sum(length)", parts=sorted_parts))
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concatenated_ids}, CAST(4 * {padded_size} AS int), X'{pad_hex}') AS ids",
            "transform(parts, p -> struct(p.offset, p.length, p.doc_id, p.start)) AS pieces",
        )
    )


def _piece_lengths(
    doc_tokens: np.ndarray, capacity: int, splits: Mapping[int, Sequence[int]] | None
) -> np.ndarray:
    end_indices = np.cumsum(-(-doc_tokens // capacity))
    lengths = np.full(end_indices[-1], capacity)
    lengths[end_indices - 1] = (doc_tokens - 1) % capacity + 1
    if not splits:
        return lengths
    return np.array(
        [part for length in lengths.tolist() for part in splits.get(length, [length])]
    )


def _materialize_pieces(pieces: DataFrame) -> DataFrame:
    return materialized(
        pieces.selectExpr("length", "xxhash64(*) AS lot", "struct(*) AS piece")
    )


def _length_histogram(pieces: DataFrame) -> dict[int, int]:
    """Count pieces by length. The size of the collected result is bounded by sequence capacity."""
    return dict(pieces.groupBy("length").count().collect())


def _assign_slots(pieces: DataFrame, patterns: Iterable[PackingPattern]) -> DataFrame:
    slots = pieces.sparkSession.createDataFrame(_build_slot_table(patterns))
    relative_rank = "(rank - first_rank)"
    return (
        _rank_by_length(pieces)
        .join(F.broadcast(slots), "length")
        .where("rank >= first_rank AND rank < end_rank")
        .selectExpr(
            "piece.*",
            f"first_sequence + {relative_rank} DIV copies AS sequence_id",
            f"first_offset + {relative_rank} % copies * length AS offset",
        )
    )


def _rank_by_length(pieces: DataFrame) -> DataFrame:
    bucketed = pieces.selectExpr("*", f"pmod(lot, {RANK_BLOCKS}) AS block")
    offset_expr = (
        "sum(count) OVER (PARTITION BY length ORDER BY block) - count AS before"
    )
    offsets = (
        bucketed.groupBy("length", "block")
        .count()
        .selectExpr("length", "block", offset_expr)
    )
    rank_expr = "before + row_number() OVER (PARTITION BY length, block ORDER BY lot) - 1 AS rank"
    return bucketed.join(offsets, ["length", "block"]).selectExpr(
        "length", "piece", rank_expr
    )


def _build_slot_table(patterns: Iterable[PackingPattern]) -> pa.Table:
    """Map rank ranges to sequence slots, with one row per pattern and length, not per piece."""
    slots, next_rank, sequence_id = [], Counter(), 0
    for counts_by_length, n_sequences in patterns:
        offset = 0
        for length, count in counts_by_length.items():
            end_rank = next_rank[length] + count * n_sequences
            slots.append(
                (length, next_rank[length], end_rank, count, sequence_id, offset)
            )
            next_rank[length] = end_rank
            offset += count * length
        sequence_id += n_sequences
    columns = np.array(slots, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return pa.table(dict(zip(_SLOT_COLUMNS, columns)))
