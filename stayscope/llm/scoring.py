"""Score documents with language models trained on the corpus itself.

The main model is byte-level context-tree weighting. A word unigram model with add-one smoothing
serves as the baseline. Both normalize a text to its lower-cased words followed by an end marker.

Every score is a sum over a text's words or bytes. Tasks sum the frequent keys using a size-limited
broadcast lookup and emit the rare keys, whose contributions are added by a join. Text is never
shuffled, regardless of corpus size.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.expressions import named_columns
from stayscope.llm.context_tree import (
    MAX_DEPTH,
    MIN_DEPTH,
    extract_ngrams,
    log10_probabilities,
)
from stayscope.llm.frames import ensure_parallelism
from stayscope.llm.lookups import MAX_BROADCAST_ENTRIES, Entries, split_by_frequency
from stayscope.llm.ragged import Ragged
from stayscope.llm.tasks import Columns, split_batches, map_chunks, map_partitions
from stayscope.llm.words import hash_words, split_words
from stayscope.sources.scratch import materialized

DEPTH = 4

# Bytes of partial counts that a task pre-aggregates at a time before the shuffle.
COMBINED_BYTES = 16 * 2**20

_COMMON_SUMS_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, n_bytes long, n_known long, "
    "log10_counts double, log10_p double, rare_words array<long>, rare_grams array<long>"
)

# Words and n-grams share one count table: word keys are negative, n-gram keys are non-negative.
_WORD_SIGN = np.int64(-(2**63))
_END_KEY = -1

# Words never contain a newline, so it serves as both the end marker and the left padding.
_END_MARK = "\n"


class _Tokens(NamedTuple):
    """Dictionary-encoded tokens: each text's ``codes`` index into the distinct ``keys``."""

    codes: Ragged
    keys: np.ndarray

    def tally(self, held_out: np.ndarray) -> pa.RecordBatch:
        """Count each ``key`` in all texts (``uses``) and in those not ``held_out`` (``count``)."""
        codes = self.codes.values
        totals, held_out_counts = (
            np.bincount(subset, minlength=len(self.keys)).astype(np.int32)
            for subset in (codes, codes[np.repeat(held_out, self.codes.lengths)])
        )
        return pa.record_batch(
            {"key": self.keys, "uses": totals, "count": totals - held_out_counts}
        )

    def sums(self, values_by_key: np.ndarray) -> np.ndarray:
        return self.codes.with_values(values_by_key[self.codes.values]).sums()

    def listed(self, key_mask: np.ndarray) -> pa.Array:
        """Return each text's occurrences of the keys selected by ``key_mask``."""
        indices = np.flatnonzero(key_mask[self.codes.values])
        offsets = np.searchsorted(indices, self.codes.offsets)
        return Ragged(self.keys[self.codes.values[indices]], offsets).to_lists()


def score_documents(
    docs: DataFrame,
    held_out: Column,
    depth: int = DEPTH,
    max_broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Train on the full ``text`` of all rows that are not ``held_out``, then score every row.

    ``score`` is the text's log10 probability given contexts of up to ``depth`` bytes, and
    ``bits_per_byte`` is its code length. ``base_score`` is its log10 probability under the unigram
    model. ``n_tokens`` counts its words plus the end marker, of which ``n_known`` occur in the
    training set of ``train_tokens`` tokens.

    Null or blank text consists of only the end marker, and a null ``held_out`` is treated as false.
    Duplicate rows are each counted and scored. With no training data, each byte costs 8 bits.
    """
    if not MIN_DEPTH <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be from {MIN_DEPTH} to {MAX_DEPTH}")
    held_out_col = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = ensure_parallelism(docs.select("doc_id", "text", held_out_col))
    partial_counts = map_partitions(
        texts, partial(_count_tokens, depth=depth), "key long, uses long, count long"
    )
    counts = materialized(
        partial_counts.groupBy("key").agg(
            *named_columns(uses="sum(uses)", count="sum(count)")
        )
    )
    words = counts.where("key < 0")
    ngrams = counts.where("key >= 0")
    train_tokens, vocab_size = words.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    log_probs = log10_probabilities(
        ngrams.withColumnRenamed("key", "gram"), depth, carried=["uses"]
    )
    lookup = words.selectExpr("key", "uses", "double(count) AS value").union(
        materialized(log_probs)
    )
    common, rare = split_by_frequency(lookup, max_broadcast_entries)
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common)
    partial_sums = map_chunks(
        texts,
        lambda rows: _sum_common(rows, common_broadcast.value, depth),
        _COMMON_SUMS_SCHEMA,
    )
    return _add_rare_entries(partial_sums, rare).selectExpr(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        f"{train_tokens}L AS train_tokens",
        f"log10_counts - n_tokens * log10({train_tokens + vocab_size + 1}L) AS base_score",
        "log10_p AS score",
        "-log10_p / log10(2) / n_bytes AS bits_per_byte",
    )


def _sum_common(rows: pa.RecordBatch, common: Entries, depth: int) -> Columns:
    """Compute each text's partial sums over the ``common`` entries and list its rare keys."""
    word_lists = split_words(rows["text"])
    words = _encode_words(word_lists)
    ngrams = _encode_ngrams(word_lists, depth)
    (counts, is_rare_word), (log10_p, is_rare_ngram) = common.get(
        words.keys
    ), common.get(ngrams.keys)
    return {
        "doc_id": rows["doc_id"],
        "held_out": rows["held_out"],
        "n_tokens": words.codes.lengths,
        "n_bytes": ngrams.codes.lengths,
        "n_known": words.sums(counts > 0),
        "log10_counts": words.sums(np.log10(counts + 1)),
        "log10_p": ngrams.sums(log10_p),
        "rare_words": words.listed(is_rare_word),
        "rare_grams": ngrams.listed(is_rare_ngram),
    }


def _add_rare_entries(partial_sums: DataFrame, rare: DataFrame) -> DataFrame:
    """Join each row's rare keys to ``rare`` and add their contributions to ``partial_sums``."""
    # Materialize to keep the surrogate row ids stable; doc_id may be null or duplicated.
    rows = materialized(partial_sums.withColumn("row", F.monotonically_increasing_id()))
    agg_exprs = {
        "n_known": "count_if(key < 0 AND value > 0)",
        "log10_counts": "sum(log10(value + 1)) FILTER (WHERE key < 0)",
        "log10_p": "sum(value) FILTER (WHERE key >= 0)",
    }
    # The planner underestimates the size of exploded arrays and may broadcast them without the hint.
    rare_sums = (
        rows.selectExpr("row", "explode(concat(rare_words, rare_grams)) AS key")
        .join(rare.hint("merge"), "key")
        .groupBy("row")
        .agg(
            *named_columns(**{f"more_{name}": expr for name, expr in agg_exprs.items()})
        )
    )
    totals = {name: F.expr(f"{name} + coalesce(more_{name}, 0)") for name in agg_exprs}
    return rows.join(rare_sums, "row", "left").withColumns(totals)


def _encode_words(word_lists: pa.ListArray) -> _Tokens:
    words = hash_words(word_lists)
    keys = np.append(words.hashes.view(np.int64) | _WORD_SIGN, _END_KEY)
    return _Tokens(words.codes.ended_by(len(keys) - 1), keys)


def _encode_ngrams(word_lists: pa.ListArray, depth: int) -> _Tokens:
    joined = pc.binary_join(word_lists.cast(pa.list_(pa.string())), " ")
    padded = pc.binary_join_element_wise(_END_MARK * depth, joined, _END_MARK, "")
    ngrams = extract_ngrams(Ragged.of_bytes(padded), depth)
    encoded = pa.array(ngrams.values).dictionary_encode()
    return _Tokens(
        ngrams.with_values(encoded.indices.to_numpy()), encoded.dictionary.to_numpy()
    )


def _count_tokens(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[Columns]:
    """Yield a partition's word and n-gram counts, pre-aggregated within a memory limit."""

    def count_chunks() -> Iterator[pa.RecordBatch]:
        for rows in split_batches(batches):
            word_lists = split_words(rows["text"])
            held_out = rows["held_out"].to_numpy(zero_copy_only=False)
            yield _encode_words(word_lists).tally(held_out)
            yield _encode_ngrams(word_lists, depth).tally(held_out)

    for counts in split_batches(count_chunks(), COMBINED_BYTES):
        keys = counts["key"].dictionary_encode()
        yield {"key": keys.dictionary} | {
            name: np.bincount(keys.indices.to_numpy(), counts[name].to_numpy()).astype(
                np.int64
            )
            for name in ("uses", "count")
        }
