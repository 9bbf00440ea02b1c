"""Prefix filtering: assign shingle sets to tiles so that any two similar sets share a tile.

A tile is a blocking key made of a shingle and a band of set sizes. With shingles in a global order,
rarest first, similar sets share at least one shingle in their prefixes. Each set is therefore
assigned to the tiles of its prefix shingles in its own ("home") size band, and also in the next
("guest") band if it can be similar to a set that large.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.llm.frames import join_materialized
from stayscope.llm.ragged import Ragged
from stayscope.llm.shingles import SimilarityConfig
from stayscope.llm.tasks import Columns, split_batches, map_chunks, map_partitions
from stayscope.sources.scratch import materialized

TILE = ["shingle", "band"]

# Shingle frequencies are estimated with a fixed-size sketch of hashed counters. The counts affect
# only the shingle order, and hence the tile sizes, never which sets are similar.
SKETCH_ROWS, SKETCH_COLUMNS = 256, 4096

# Rows with a frequent shingle are salted across this many buckets to avoid skew.
SALT_BUCKETS = 4096


def build_shingle_sets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute ``size``, ``digest``, size band, signatures and ``prefix`` per ``id`` and ``text``.

    The first ``n_rare`` shingles of the prefix are not unusually frequent in the corpus.
    """
    broadcast_levels = texts.sparkSession.sparkContext.broadcast(
        _frequency_levels(texts, similarity)
    )

    def compute_features(batch: pa.RecordBatch) -> Columns:
        sets = similarity.sets(batch["text"])
        levels = broadcast_levels.value[_sketch_indices(sets)]
        sorted_shingles = sets.values[
            np.argsort(sets.row_numbers() << 8 | levels, kind="stable")
        ]
        lengths = similarity.prefix_lengths(sets.lengths)
        bands = similarity.bands(sets.lengths)
        prefixes = Ragged.of_ranges(
            sorted_shingles.view(np.int64), sets.offsets[:-1], lengths
        )
        return {
            "id": batch["id"],
            "size": sets.lengths,
            "digest": [xxhash.xxh3_128_digest(row) for row in sets],
            "home_band": bands,
            "band_end": similarity.band_ends[bands],
            "home_signature": similarity.signatures(sets, bands).to_lists(),
            "guest_signature": similarity.signatures(sets, bands + 1).to_lists(),
            "n_rare": sets.with_values(levels == 0).sums(),
            "prefix": prefixes.to_lists(),
        }

    schema = (
        "id long, size long, digest binary, home_band int, band_end long, "
        "home_signature array<long>, guest_signature array<long>, n_rare long, prefix array<long>"
    )
    return map_chunks(texts, compute_features, schema)


def assign_tiles(
    sets: DataFrame, distinct_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return a row for each of the ``distinct_sets`` in each tile where it may have a match.

    The ``signature`` has the width used by the tile's band.

    ``reach`` is the maximum size of a similar set, given that the tile's shingle is the first one
    they share. Of the tile's ``n_members``, the ``pivot`` has the fewest rarer shingles: among
    near-duplicates, it is the one closest to the original.
    """
    overlap = similarity.overlap_share
    reach_expr = (
        f"(size - position) * {overlap.denominator} DIV {overlap.numerator} - size"
    )
    bands_expr = (
        "IF(reach >= band_end, array(home_band, home_band + 1), array(home_band))"
    )
    members = materialized(
        _shared_prefix_shingles(sets)
        .join(distinct_sets.select("id", "size", "home_band", "band_end"), "id")
        .distinct()
        .selectExpr("*", f"{reach_expr} AS reach")
        .selectExpr("* EXCEPT (band_end)", f"explode({bands_expr}) AS band")
    )
    signature_expr = (
        "IF(band = home_band, home_signature, guest_signature) AS signature"
    )
    return (
        join_materialized(members, _prune_tiles(members), TILE, "inner", spread_by="id")
        .where("reach >= smallest AND size <= farthest")
        .join(
            distinct_sets.select("id", "size", "home_signature", "guest_signature"),
            ["id", "size"],
        )
        .selectExpr(*TILE, "id", "size", "reach", signature_expr, "n_members", "pivot")
    )


def _shared_prefix_shingles(sets: DataFrame) -> DataFrame:
    """Explode prefixes by ``position``, dropping rare shingles unique to one set (the majority)."""
    salt_expr = f"IF(position < n_rare, 0, 1 + pmod(hash(id), {SALT_BUCKETS}))"
    return (
        sets.where("id IS NOT NULL")
        .selectExpr("id", "n_rare", "posexplode(prefix) AS (position, shingle)")
        .selectExpr("id", "position", "shingle", f"{salt_expr} AS salt")
        .selectExpr("*", "count(*) OVER (PARTITION BY shingle, salt) AS holders")
        .where("holders > 1 OR salt > 0")
        .select("id", "position", "shingle")
    )


def _prune_tiles(members: DataFrame) -> DataFrame:
    """Return tiles that can yield a candidate pair; of those with equal members, keep the first."""
    tiles = members.groupBy(*TILE).agg(
        *named_columns(
            n_members="count(*)",
            first_id="min(id)",
            roll="bit_xor(xxhash64(id, size))",
            has_host="bool_or(home_band = band)",
            position="min(position)",
            pivot="min_by(id, shiftleft(CAST(position AS long), 32) + hash(id))",
            smallest="min(size)",
            farthest="max(reach)",
        )
    )
    return (
        tiles.where("n_members > 1 AND has_host AND farthest >= smallest")
        .groupBy("band", "n_members", "first_id", "roll", "smallest")
        .agg(
            *named_columns(
                shingle="min_by(shingle, position)",
                pivot="min_by(pivot, position)",
                farthest="max(farthest)",
            )
        )
        .drop("first_id", "roll")
    )


def _sketch_indices(sets: Ragged) -> np.ndarray:
    return sets.values.view(np.int64) & (SKETCH_ROWS * SKETCH_COLUMNS - 1)


def _frequency_levels(texts: DataFrame, similarity: SimilarityConfig) -> np.ndarray:
    """Return each counter's level: 0 within normal variation, plus 1 per doubling beyond it."""

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        sketch = np.zeros(SKETCH_ROWS * SKETCH_COLUMNS, np.int64)
        for batch in split_batches(batches):
            np.add.at(sketch, _sketch_indices(similarity.sets(batch["text"])), 1)
        yield _serialize_sketch(sketch)

    schema = "row int, counters binary"
    partial_sketches = map_partitions(
        texts.select("text"), count_shingles, schema
    ).repartition("row")
    totals = map_partitions(
        partial_sketches,
        lambda batches: [_serialize_sketch(_merge_sketches(batches))],
        schema,
    )
    counters = _merge_sketches(totals.toArrow().to_batches()).ravel()
    median, p84 = np.quantile(counters, [0.5, 0.84])
    excess = np.maximum(counters - median, 0) // (4 * (p84 - median) + 16)
    return np.frexp(excess)[1].astype(np.uint8)


def _serialize_sketch(sketch: np.ndarray) -> Columns:
    grid = sketch.reshape(SKETCH_ROWS, SKETCH_COLUMNS)
    rows = np.flatnonzero(grid.any(axis=1))
    downcast_rows = (
        grid[row].astype(np.min_scalar_type(grid[row].max())) for row in rows
    )
    return {"row": rows, "counters": [counters.tobytes() for counters in downcast_rows]}


def _merge_sketches(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    grid = np.zeros((SKETCH_ROWS, SKETCH_COLUMNS), np.uint64)
    for batch in batches:
        for row, counters in zip(
            batch["row"].to_pylist(), batch["counters"].to_pylist()
        ):
            grid[row] += np.frombuffer(counters, f"u{len(counters) // SKETCH_COLUMNS}")
    return grid
