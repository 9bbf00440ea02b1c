"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) from n-gram counts.

Each byte is decomposed into eight binary decisions. Each decision, conditioned on the preceding
bits, has a context tree: the root ignores the preceding bytes, and each level adds one byte of
context. A node's weighted probability is the mean of its Krichevsky-Trofimov (KT) estimate and the
product of its children's weighted probabilities. A prediction mixes the estimates at all depths in
proportion to their contribution to that weighted probability.

An n-gram (``gram``) packs a byte and its ``depth`` context bytes into one integer: the predicted
byte is the most significant, followed by its context from nearest to farthest. Subtrees below the
second level are independent and are weighted in separate tasks. The top two levels have at most
257 x 255 nodes.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.llm.ragged import Ragged
from stayscope.llm.tasks import Columns, split_batches, map_partitions

# A subtree has at most 256 ** (depth - 1) n-grams, and an n-gram must fit in a non-negative long.
MIN_DEPTH, MAX_DEPTH = 2, 6
SUBTREE_BATCH_BYTES = 2**20

_EXACT_HALVES = 256
_LOG_GAMMA_OF_HALF = np.array(
    [0, *(math.lgamma(n / 2) for n in range(1, _EXACT_HALVES))]
)


class Nodes(NamedTuple):
    """Nodes at one depth. ``key`` packs the context, with the decision (1-255) in the low byte."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_weighted: np.ndarray | None


class Level(NamedTuple):
    """``nodes`` sorted by key, with the mixing weight (``trust``) of each node's own estimate."""

    nodes: Nodes
    trust: np.ndarray

    def mix(
        self, node_idx: np.ndarray, bits: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        """Mix the KT probability of ``bits`` at ``node_idx`` with that of the deeper contexts."""
        zeros = self.nodes.zeros[node_idx]
        ones = self.nodes.ones[node_idx]
        weight = self.trust[node_idx]
        kt_estimate = (np.where(bits, ones, zeros) + 0.5) / (zeros + ones + 1)
        return weight * kt_estimate + (1 - weight) * child_prob


def extract_ngrams(padded: Ragged, depth: int) -> Ragged:
    """Extract one n-gram per byte, except for the first ``depth`` context bytes of each row."""
    buffer = np.append(padded.values, np.zeros(8, np.uint8))
    windows = np.ndarray(len(padded.values), "<i8", buffer, strides=(1,))
    within_row = np.ones(len(windows), bool)
    within_row[(padded.offsets[1:, None] - np.arange(1, depth + 1)).ravel()] = False
    ngrams = windows[within_row]
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return Ragged.of_lengths(ngrams, padded.lengths - depth)


def log10_probabilities(
    counts: DataFrame, depth: int, carried: Sequence[str] = ()
) -> DataFrame:
    """Compute ``log10_p``, the log probability of each ``gram``'s byte given its context.

    ``counts`` must be materialized, with one row per ``gram`` and its ``count`` in the training
    text. N-grams that only need scoring have a count of 0. ``carried`` columns are passed through.
    """
    subtree_expr = f"shiftright(gram, {8 * (depth - MIN_DEPTH)}) & 65535 AS subtree"
    ngrams = counts.selectExpr("gram", "count", *carried, subtree_expr)
    passthrough_schema = counts.select("gram", *carried).schema
    partitioned = ngrams.repartition("subtree").sortWithinPartitions("subtree")

    def aggregate_subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _rebatch_by_subtree(batches):
            for _, levels in _weight_subtrees(batch, depth):
                roots = levels[-1][0].nodes
                yield _merge_nodes(roots._replace(key=_parent_keys(roots.key)))[
                    0
                ]._asdict()

    schema = "key long, zeros double, ones double, log_weighted double"
    sums = named_columns(
        zeros="sum(zeros)", ones="sum(ones)", log_weighted="sum(log_weighted)"
    )
    totals = (
        map_partitions(partitioned, aggregate_subtrees, schema)
        .groupBy("key")
        .agg(*sums)
        .toArrow()
    )
    level1, _ = _build_parent_level(
        Nodes(*(totals[name].to_numpy() for name in Nodes._fields))
    )
    root, root_idx = _build_parent_level(
        level1.nodes._replace(key=_parent_keys(level1.nodes.key))
    )
    broadcast_levels = counts.sparkSession.sparkContext.broadcast(
        (level1, root, root_idx)
    )

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        level1, root, root_idx = broadcast_levels.value
        for batch in _rebatch_by_subtree(batches):
            log10_p = np.zeros(len(batch))
            for bits, levels in _weight_subtrees(batch, depth):
                level2, node_idx = levels[-1]
                node_idx = np.searchsorted(
                    level1.nodes.key, _parent_keys(level2.nodes.key)
                )[node_idx]
                probability = 0.5
                for level, node_idx in [
                    *levels,
                    (level1, node_idx),
                    (root, root_idx[node_idx]),
                ]:
                    probability = level.mix(node_idx, bits, probability)
                log10_p += np.log10(probability)
            yield {name: batch[name] for name in passthrough_schema.names} | {
                "log10_p": log10_p
            }

    return map_partitions(
        partitioned, predict, f"{passthrough_schema.toDDL()}, log10_p double"
    )


def _rebatch_by_subtree(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``subtree`` so that no subtree spans two batches."""
    pending = []
    for batch in split_batches(batches, SUBTREE_BATCH_BYTES):
        subtrees = batch["subtree"].to_numpy()
        if last_start := int(np.searchsorted(subtrees, subtrees[-1])):
            yield pa.concat_batches([*pending, batch[:last_start]])
            pending = []
        pending.append(batch[last_start:])
    if pending:
        yield pa.concat_batches(pending)


def _weight_subtrees(
    batch: pa.RecordBatch, depth: int
) -> Iterator[tuple[np.ndarray, list[tuple[Level, np.ndarray]]]]:
    """For each bit position, yield the n-grams' bits and (level, node indices) pairs, leaves first.

    Bit positions share no nodes, so only one position's trees need to be in memory at a time.
    """
    ngrams = batch["gram"].to_numpy()
    counts = batch["count"].to_numpy()
    byte_with_sentinel = ngrams >> 8 * depth | 256
    context = ngrams & (1 << 8 * depth) - 1
    for bit_pos in range(8):
        bits = byte_with_sentinel >> bit_pos & 1
        leaf_keys = context << 8 | byte_with_sentinel >> bit_pos + 1
        level, node_idx = _build_parent_level(
            Nodes(leaf_keys, counts * (1 - bits), counts * bits, None)
        )
        levels = [(level, node_idx)]
        for _ in range(depth - MIN_DEPTH):
            level, parent_idx = _build_parent_level(
                level.nodes._replace(key=_parent_keys(level.nodes.key))
            )
            node_idx = parent_idx[node_idx]
            levels.append((level, node_idx))
        yield bits, levels


def _parent_keys(keys: np.ndarray) -> np.ndarray:
    """Return the parent keys by dropping the farthest context byte and keeping the decision."""
    return keys >> 16 << 8 | keys & 255


def _merge_nodes(nodes: Nodes) -> tuple[Nodes, np.ndarray]:
    """Sum nodes by key; return the merged nodes and each input node's index among them."""
    keys, inverse = np.unique(nodes.key, return_inverse=True)
    sums = (
        None if column is None else np.bincount(inverse, column, len(keys))
        for column in nodes[1:]
    )
    return Nodes(keys, *sums), inverse


def _build_parent_level(children: Nodes) -> tuple[Level, np.ndarray]:
    """Build the level above ``children``, which must be keyed by parent.

    ``children.log_weighted`` is None when building the leaf level.
    """
    nodes, parent_idx = _merge_nodes(children)
    log_kt = (
        _log_gamma(nodes.zeros + 0.5)
        + _log_gamma(nodes.ones + 0.5)
        - _log_gamma(nodes.zeros + nodes.ones + 1.0)
        - math.log(math.pi)
    )
    if nodes.log_weighted is None:
        return (
            Level(nodes._replace(log_weighted=log_kt), np.ones(len(log_kt))),
            parent_idx,
        )
    log_total = np.logaddexp(log_kt, nodes.log_weighted)
    return (
        Level(
            nodes._replace(log_weighted=log_total - math.log(2)),
            np.exp(log_kt - log_total),
        ),
        parent_idx,
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Compute log-gamma of positive multiples of 0.5 by lookup, or Stirling's series if large."""
    table_idx = (2 * x).astype(np.int64)
    result = _LOG_GAMMA_OF_HALF.take(table_idx, mode="clip")
    z = x[table_idx >= _EXACT_HALVES]
    series = (
        (z - 0.5) * np.log(z)
        - z
        + math.log(math.tau) / 2
        + 1 / (12 * z)
        - 1 / (360 * z**3)
    )
    result[table_idx >= _EXACT_HALVES] = series
    return result
