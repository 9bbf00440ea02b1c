"""Distributed connected components for graphs too large for a single machine.

Each task first contracts its local edges. The remaining graph is merged by alternating large-star
and small-star steps (Kiveris et al., 2014), which collapse long paths in a few iterations.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stayscope.functions.expressions import named_columns
from stayscope.llm.tasks import Columns, map_chunks
from stayscope.operators.joins import lookup_join
from stayscope.sources.scratch import materialized

CONTRACTED_BYTES = 16 * 2**20

_EDGE_SCHEMA = "id long, parent long"


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``id`` in a two-column edge list with its smallest connected id, as ``component``.

    The smallest id of each component has no output row.
    """
    edges = edge_list.toDF("id", "parent").dropna()
    while True:
        forest = materialized(
            map_chunks(
                edges.distinct(), _contract_edges, _EDGE_SCHEMA, CONTRACTED_BYTES
            )
        )
        parent_bounds = materialized(_parent_bounds(forest))
        if parent_bounds.where("component < highest").isEmpty():
            return parent_bounds.where("component < id").select("id", "component")
        edges = _small_star(materialized(_large_star(forest)))


def _contract_edges(edges: pa.RecordBatch) -> Columns:
    """Connect each id to the smallest id reachable within this batch of edges."""
    ids, endpoints = np.unique(
        [edges["id"].to_numpy(), edges["parent"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(ids))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
        endpoints = root[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    has_parent = root != np.arange(len(ids))
    return {"id": ids[has_parent], "parent": ids[root[has_parent]]}


def _parent_bounds(forest: DataFrame) -> DataFrame:
    """Return each id's minimum and maximum parent, which are equal at convergence.

    Every parent also counts as its own parent.
    """
    candidates = forest.selectExpr("explode(array(id, parent)) AS id", "parent")
    return candidates.groupBy("id").agg(
        *named_columns(component="min(parent)", highest="max(parent)")
    )


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(*named_columns(lowest="min(parent)"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each id to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("id", "parent")
    joined = lookup_join(edges, grandparents, ["parent"], "left", spread_by="id")
    return joined.selectExpr("id", "coalesce(lowest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each id and its other parents to its minimum parent."""
    joined = lookup_join(edges, _min_parents(edges), ["id"], spread_by="parent")
    return joined.selectExpr(
        "IF(parent = lowest, id, parent) AS id", "lowest AS parent"
    )
