"""Connected components of graphs with time and road position coordinates.

Edges are partitioned into tiles of bounded size, and each tile is labelled in one task. Nodes shared between
tiles connect their labels, producing a much smaller graph for the next level, which uses larger tiles. Coordinates
are 32-bit, so components of any length converge in a few levels; most data needs one or two.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, shiftleft

from milepost.functions.arithmetic import as_long
from milepost.sources.workspace import materialize

_TILE = ("tile_t", "tile_x")
_TILE_GROWTH_FACTOR = 64

# Pickle this module by value so executors can run the Arrow UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def grid_node_id(t: Column | str, x: Column | str) -> Column:
    """Pack two 32-bit coordinates into a 64-bit node id that sorts by `t`, then by `x`."""
    return shiftleft(as_long(t), 32) + (as_long(x) + 2**31)


def with_component(
    nodes: DataFrame, edges: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add `component`, the minimum node id connected to each row's `node`, with a separate graph per `keys` group.

    `edges` has the key columns, the 64-bit node ids `src` and `dst`, and the edge's tile (`tile_t`, `tile_x`).
    Any tile assignment gives the correct result; the caller should choose one that bounds the edges per tile.
    """
    return _relabel(
        nodes.withColumn("component", col("node")),
        _find_connected_components(edges, keys),
        keys,
    )


def _find_connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the key columns, `node` and `component` for every node that has an edge."""
    edges = edges.select(*keys, *_TILE, "src", "dst")
    labels = materialize(
        edges.groupBy(*keys, *_TILE)
        .applyInArrow(_contract_to_min_node, edges.schema)
        .withColumn("component", F.min("dst").over(Window.partitionBy(*keys, "src")))
    )
    is_cross_tile = col("dst") != col("component")
    nodes = labels.select(*keys, col("src").alias("node"), "component").distinct()
    cross_edges = labels.where(is_cross_tile).select(
        *keys,
        *(expr(f"{axis} div {_TILE_GROWTH_FACTOR}").alias(axis) for axis in _TILE),
        col("component").alias("src"),
        "dst",
    )
    return (
        nodes
        if cross_edges.count() == 0
        else _relabel(
            nodes, _find_connected_components(cross_edges.distinct(), keys), keys
        )
    )


def _relabel(df: DataFrame, merged_labels: DataFrame, keys: Sequence[str]) -> DataFrame:
    label_mapping = merged_labels.select(
        *keys, col("node").alias("component"), col("component").alias("merged")
    )
    return (
        df.join(label_mapping.hint("shuffle_hash"), [*keys, "component"], "left")
        .withColumn("component", coalesce("merged", "component"))
        .drop("merged")
    )


def _contract_to_min_node(edges: pa.Table) -> pa.Table:
    """Replace a tile's edges with one edge from each node to the minimum node id in its component."""
    nodes, indices = np.unique(
        np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()]),
        return_inverse=True,
    )
    src, dst = indices.reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    tile_keys = edges.drop_columns(["src", "dst"]).take(
        np.zeros(len(nodes), dtype=np.int64)
    )
    return tile_keys.append_column("src", pa.array(nodes)).append_column(
        "dst", pa.array(nodes[root])
    )
