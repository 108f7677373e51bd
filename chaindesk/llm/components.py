"""Distributed connected components for graphs that do not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chaindesk.operators.sizing import prepare_for_skew_join
from chaindesk.sources.scratch import materialize


def connected_components(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    Edges point from the larger node to the smaller and are partitioned by the larger, which spreads a hub's edges
    across all tasks. Each task reduces its edges to stars, then pointer jumping moves each edge to its root's root,
    halving all path lengths. This repeats until only disjoint stars remain.
    """
    edges = links.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    ).filter("node != root")
    edges = edges.mapInArrow(_to_star_edges, edges.schema)
    while True:
        stars = materialize(
            edges.repartition("node").mapInArrow(_to_star_edges, edges.schema)
        )
        if _are_disjoint_stars(stars):
            return stars
        next_roots = stars.groupBy(F.col("node").alias("root")).agg(
            F.min("root").alias("beyond")
        )
        edges = stars.join(
            prepare_for_skew_join(next_roots), "root", "left"
        ).selectExpr("node", "coalesce(beyond, root) AS root")


def _are_disjoint_stars(stars: DataFrame) -> bool:
    """Return True if no node has multiple roots or is both a leaf and a root."""
    endpoints = stars.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    return (
        endpoints.groupBy("id")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS shared"))
        .filter("shared")
        .count()
        == 0
    )


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rewrite a partition's edges so each node points directly to the smallest node in its local component."""
    if not (batches := list(batches)):
        return
    edges = pa.Table.from_batches(batches)
    nodes, endpoints = np.unique(
        np.concatenate([edges["node"].to_numpy(), edges["root"].to_numpy()]),
        return_inverse=True,
    )
    (src, dst), root = np.split(endpoints, 2), np.arange(len(nodes))
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_root := root[root], root):
            root = next_root
    is_leaf = nodes[root] != nodes
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[root][is_leaf]})
