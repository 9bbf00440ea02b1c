"""Exact top-k search by inner product.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each
block searches each shard's sorted lists with the threshold algorithm, and the per-shard results
are merged.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from stayscope.llm.tasks import Columns, map_cogroups
from stayscope.llm.threshold_search import SortedLists
from stayscope.sources.scratch import materialized

# Approximate number of vector components per candidate shard or query block.
BLOCK_COMPONENTS = 2**20
QUERY_BATCH_SIZE = 1024


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Return each ``vec_id`` with its ``embedding`` quantized to a ``vector`` of floor(scale * x).

    Embeddings that are null or contain null or non-finite values are dropped.
    """
    is_finite = (
        "forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))"
    )
    vector_expr = f"transform(embedding, x -> floor({scale} * double(x))) AS vector"
    return embeddings.where(is_finite).selectExpr("vec_id", vector_expr)


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id, and
    ties go to the lower id. If there are fewer than ``k`` candidates, all are returned. Shorter
    vectors are zero-padded. Rows are deduplicated, and rows containing any null are dropped.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = _clean_vectors(queries), _clean_vectors(candidates)
    (n_queries, query_width), (n_candidates, width) = (
        df.selectExpr("count(*)", "coalesce(max(size(vector)), 0)").first()
        for df in (queries, candidates)
    )
    width = max(width, query_width, 1)
    n_blocks, n_shards = (
        count * width // block_components + 1 for count in (n_queries, n_candidates)
    )

    def bucket_and_replicate(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        return df.selectExpr(
            "*",
            f"pmod(hash(vec_id, vector), {n_buckets}) AS {bucket_col}",
            f"explode(sequence(0, {n_replicas - 1})) AS {replica_col}",
        )

    shard_top_k = map_cogroups(
        bucket_and_replicate(queries, "block", n_blocks, "shard", n_shards),
        bucket_and_replicate(candidates, "shard", n_shards, "block", n_blocks),
        ["block", "shard"],
        partial(_search_shard, k=k, width=width),
        "query_id long, vec_id long, score long",
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return shard_top_k.selectExpr("query_id", rank_expr, "vec_id", "score").where(
        f"rank <= {k}"
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    typed_vectors = vectors.selectExpr(
        "CAST(vec_id AS long) AS vec_id", "CAST(vector AS array<long>) AS vector"
    )
    valid_vectors = typed_vectors.where(
        "vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)"
    )
    return materialized(valid_vectors.distinct())


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, width: int
) -> Iterator[Columns]:
    if not len(queries) or not len(shard):
        return
    shard = shard.sort_by("vec_id")
    index = SortedLists(shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], width))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(start, QUERY_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        matches = index.search(query_ids, _to_matrix(batch["vector"], width), k)
        yield {
            "query_id": query_ids[matches.query],
            "vec_id": index.ids[matches.row],
            "score": matches.score,
        }


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), width), np.int64)
    has_value = np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix
