"""Distributed connected components for graphs too large for a single machine.

Each task first contracts its local edges into star graphs. Stars are then merged across tasks using the
large-star and small-star steps of Kiveris et al., "Connected components in MapReduce and beyond", 2014.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackmill.llm.tasks import map_blocks, materialize_compressed
from trackmill.operators.skew import salted_join
from trackmill.workspace import releasing_tables

LINKS_PER_TASK = 1_000_000
LINK_DDL = "node long, root long"


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root) for each non-root node, rooted at its component's minimum. IDs must be non-null integers."""
    with releasing_tables():
        links = links.toDF("node", "root")
        while True:
            links = materialize_compressed(links, "links")
            num_partitions = links.count() // LINKS_PER_TASK + 1
            stars = materialize_compressed(
                map_blocks(
                    links.coalesce(num_partitions),
                    _find_block_components,
                    LINK_DDL,
                    LINKS_PER_TASK,
                ),
                "stars",
            )
            if _are_disjoint(stars):
                return materialize_compressed(stars, "components", keep=True)
            links = _small_star(materialize_compressed(_large_star(stars), "links"))


def local_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute `connected_components` in memory for one block of edges."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while ((next_roots := roots[roots]) != roots).any():
            roots = next_roots
        endpoints = roots[endpoints]
    non_root_mask = roots != np.arange(len(nodes))
    return nodes[non_root_mask], nodes[roots[non_root_mask]]


def _find_block_components(links: pa.Table) -> Iterable:
    return local_connected_components(
        links["node"].to_numpy(), links["root"].to_numpy()
    )


def _are_disjoint(stars: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    endpoints = stars.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(has_root) AND count(*) > 1 AS shared"))
        .filter("shared")
        .isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = links.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    return salted_join(links, min_neighbours, ["root"], "left").select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = links.groupBy("node").agg(F.min("root").alias("smallest"))
    neighbour_links = (
        salted_join(links, min_neighbours, ["node"])
        .filter("root != smallest")
        .select("root", "smallest")
    )
    return min_neighbours.union(neighbour_links).toDF("node", "root").distinct()
