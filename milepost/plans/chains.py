"""Resolve each node of a linked list to the head of its list.

Links are sorted by tile and contracted in memory in blocks of bounded size: many small tiles share a block, and a
large tile spans several. The few remaining sublists are merged by pointer jumping.
"""

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from milepost.plans.joins import broadcast_if_small
from milepost.sources.workspace import materialize

BLOCK_ROWS = 500_000

_JUMPS_PER_PASS = 3

# Pickle this module by value so executors can run the Arrow UDF without installing the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_chain_head(
    links: DataFrame, tile_cols: Sequence[str], block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add `head` to rows with a unique `node` and its `parent`, which is null at a head. Chains must be acyclic.

    `tile_cols` affects only performance: choose columns that balance partitions and keep most links within a tile.
    Each task holds `block_rows` rows plus one Arrow batch in memory, regardless of tile size.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _rebatch(batches, block_rows):
            yield from _with_local_root(block).to_batches()

    partitioned = links.repartition(*tile_cols).sortWithinPartitions(*tile_cols, "node")
    contracted = materialize(
        partitioned.mapInArrow(
            contract_partition, f"{links.schema.toDDL()}, piece bigint"
        )
    )
    root_links = (
        contracted.where("node = piece")
        .select("node", "parent")
        .join(
            contracted.selectExpr("node AS parent", "piece").hint("merge"),
            "parent",
            "left",
        )
        .selectExpr("node", "piece AS parent")
    )
    heads = broadcast_if_small(_resolve_heads(root_links).toDF("piece", "head"))
    return contracted.join(heads, "piece").select(*links.columns, "head")


def _rebatch(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.Table]:
    """Regroup record batches into tables of `block_rows` rows. The last table may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= block_rows:
            table = pa.Table.from_batches(buffer)
            yield table.slice(0, block_rows)
            buffer = table.slice(block_rows).to_batches()
    if any(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _with_local_root(links: pa.Table) -> pa.Table:
    """Add `piece`, each node's local root: its farthest ancestor reachable within the block."""
    parent_idx = pc.index_in(links["parent"], links["node"]).fill_null(-1).to_numpy()
    root_idx = np.where(parent_idx < 0, np.arange(len(parent_idx)), parent_idx)
    while (root_idx[root_idx] != root_idx).any():
        root_idx = root_idx[root_idx]
    return links.append_column("piece", links["node"].take(root_idx))


def _resolve_heads(links: DataFrame) -> DataFrame:
    """Return `(node, head)` by pointer jumping. Each pass quadruples the distance, so 1,000 links take five passes."""
    pointers = materialize(
        links.selectExpr(
            "node", "coalesce(parent, node) AS head", "parent IS NULL AS arrived"
        )
    )
    while pointers.where("NOT arrived").count():
        lookup = pointers.toDF("head", "next_head", "arrived").hint("shuffle_hash")
        for _ in range(_JUMPS_PER_PASS):
            pointers = (
                pointers.drop("arrived")
                .join(lookup, "head")
                .selectExpr("node", "next_head AS head", "arrived")
            )
        pointers = materialize(pointers)
    return pointers.drop("arrived")
