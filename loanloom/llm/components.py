"""Distributed connected components for graphs too large for a single task.

Every node is assigned a home shard. In each round a shard receives all edges of its nodes, computes
their local components, and contracts each into a star. A node points to the first node of its star
with the same home shard, and only that node points to the root, so the root of a huge component has
few cross-shard edges. Nodes are ranked by hash, which contracts a path of n nodes in about log n rounds.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64

from loanloom.llm.arrays import mix64
from loanloom.sources.scratch import stored

SHARD_EDGES = 2**20

_STARS = """node long, parent long, root long, home long, parent_home long,
    at_home boolean, settled boolean"""


def connected_components(
    edges: DataFrame, edges_per_shard: int = SHARD_EDGES
) -> DataFrame:
    """Return every ``node`` that has an edge, with the ``root`` node that identifies its component.

    ``edges`` must have two columns of non-null 64-bit IDs, and is read once.
    """
    edges = stored(edges.toDF("node", "parent"), "edges")
    shards = max(math.ceil(edges.count() / edges_per_shard), 1)

    def contract_shards(sharded_edges: DataFrame) -> DataFrame:
        return sharded_edges.groupBy("shard").applyInArrow(
            lambda shard: _contract_to_stars(shard, shards), _STARS
        )

    # Shard the first round by edge hash to avoid skew from high-degree nodes.
    stars = contract_shards(
        edges.withColumn("shard", pmod(xxhash64("node", "parent"), shards))
    )
    shard_expr = "explode(array_distinct(array(home, parent_home))) AS shard"
    while True:
        sharded_edges = stars.filter("node <> parent").selectExpr(
            "node", "parent", shard_expr
        )
        stars = stored(contract_shards(sharded_edges), "stars")
        if stars.filter("NOT settled").isEmpty():
            return stars.filter("at_home").select("node", "root")


def _contract_to_stars(edges: pa.Table, shards: int) -> pa.Table:
    """Run one contraction round on a shard. Roots converge once every cross-shard edge ends at a root."""
    endpoints = np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    hashes, first_indices, node_indices = np.unique(
        mix64(endpoints.view(np.uint64)), True, True
    )
    nodes = endpoints[first_indices]
    home_shards = (hashes % np.uint64(shards)).view(np.int64)
    low, high = np.sort(node_indices.reshape(2, -1), axis=0)
    roots = find_component_roots(low, high, len(nodes))

    _, local_roots, group_ids = np.unique(roots * shards + home_shards, True, True)
    parents = np.where(
        local_roots[group_ids] == np.arange(len(nodes)), roots, local_roots[group_ids]
    )
    converged = np.all((home_shards[low] == home_shards[high]) | (roots[low] == low))
    return pa.table(
        {
            "node": nodes,
            "parent": nodes[parents],
            "root": nodes[roots],
            "home": home_shards,
            "parent_home": home_shards[parents],
            "at_home": home_shards == edges["shard"][0].as_py(),
            "settled": np.full(len(nodes), converged),
        }
    )


def find_component_roots(left: np.ndarray, right: np.ndarray, size: int) -> np.ndarray:
    """Return the smallest connected node for each of ``size`` nodes, given edges ``left`` to ``right``."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
