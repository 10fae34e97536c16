"""Connected components of similarity graphs, which cannot be partitioned spatially and have unbounded node degree."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, expr, lit, min_by, xxhash64

from milepost.plans.joins import skew_safe_join
from milepost.sources.workspace import materialize

# A graph is contracted to at most this many edges, which a single task can label using about 50 MB of memory.
MAX_EDGES_PER_TASK = 500_000


def min_value_in_component(
    values: DataFrame, edges: DataFrame, max_edges: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` that has an edge to another node, with the minimum `value` in its component as `lowest`.

    `values` has one row per node, and `edges` has the 64-bit node ids `src` and `dst`.
    """
    members = materialize(
        values.select("node", "value").join(
            _connected_components(edges, max_edges).hint("merge"), "node"
        )
    )
    min_values = materialize(
        members.groupBy("component").agg(F.min("value").alias("lowest"))
    )
    return skew_safe_join(
        members, min_values, ["component"], spread_by=["node"]
    ).select("node", "lowest")


def _connected_components(edges: DataFrame, max_edges: int, seed: int = 0) -> DataFrame:
    """Label each `node` with its `component`, identified by an arbitrary member node.

    Each node selects as its leader the neighbour (or itself) with the lowest random priority, and nodes with the same
    leader are contracted. Each round removes a constant fraction of the nodes (Lacki, Mirrokni and Wlodarczyk, 2018)
    and needs only salted joins and aggregations with a map-side combine.
    """
    edges = edges.where("src != dst").selectExpr(
        "least(src, dst) AS src", "greatest(src, dst) AS dst"
    )
    edges = materialize(edges.distinct())
    if edges.count() <= max_edges:
        return edges.repartition(1).mapInArrow(
            _label_components_locally, "node bigint, component bigint"
        )

    edge_leader = expr(f"if(xxhash64({seed}, src) < xxhash64({seed}, dst), src, dst)")
    endpoints = edges.select(
        explode(array("src", "dst")).alias("node"), edge_leader.alias("pick")
    )
    leaders = materialize(
        endpoints.groupBy("node").agg(
            min_by("pick", xxhash64(lit(seed), "pick")).alias("pick")
        )
    )
    for _ in ("src", "dst"):
        joined = skew_safe_join(
            edges, leaders.withColumnRenamed("node", "src"), ["src"], spread_by=["dst"]
        )
        edges = joined.selectExpr("dst AS src", "pick AS dst").distinct()
    components = materialize(
        _connected_components(edges, max_edges, seed + 1).withColumnRenamed(
            "node", "pick"
        )
    )
    labelled = skew_safe_join(leaders, components, ["pick"], spread_by=["node"])
    return labelled.select("node", coalesce("component", "pick").alias("component"))


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(
            np.hstack(endpoints).ravel(), return_inverse=True
        )
        roots = union_edges(np.arange(len(nodes)), *node_indices.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "component": nodes[roots]})


def union_edges(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Add edges to a fully path-compressed union-find forest in which each tree is rooted at its smallest node."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
