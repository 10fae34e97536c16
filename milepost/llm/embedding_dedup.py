"""Near-duplicate embedding detection: candidates from an inverted multi-index, verified by float64 cosine similarity.

Identical vectors are deduplicated first. Each distinct vector is assigned to its nearest (primary) cell and probes as
many of the next nearest cells as the target recall requires; recall is then measured against brute-force search. Both
steps use held-out vectors, because training vectors lie closer to their centroids and need fewer probes than the rest.

Oversized cells are split into tiles of bounded size. Large near-duplicate clusters take linear time: by the triangle
inequality, all vectors within half the threshold angle of a centre (a ball) are linked, so they are counted without
pairwise comparison. Each tile emits only a link count and one edge per vector, never the full set of pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    exists,
    explode,
    expr,
    forall,
    greatest,
    least,
    lit,
    map_from_entries,
    size,
    struct,
    when,
    xxhash64,
)

from milepost.llm.components import min_value_in_component, union_edges
from milepost.llm.multi_index import (
    MultiIndex,
    fit_multi_index,
    probes_for_recall,
    min_probes_per_pair,
)
from milepost.llm.training import uniform_sample
from milepost.plans.joins import skew_safe_join
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import materialize

_ROW_BATCH_SIZE = 1024
_PAIR_BATCH_SIZE = 2**16
_SAMPLE_ROWS_PER_CENTROID = 8
_PROBE_SAMPLE_SIZE = 2048
# Balls are detected in a sample of _BALL_SAMPLE vectors, and each needs at least _MIN_BALL_SAMPLE of them.
_MAX_BALLS = 63
_BALL_SAMPLE = 2048
_MIN_BALL_SAMPLE = 4
# Within a cell, a row's `kind` encodes its ball and whether it is a probe row (its primary cell is another one).
_KINDS = 2 * (_MAX_BALLS + 1)


@dataclass(frozen=True)
class IndexSettings:
    """`sample_rows` caps the training sample, and `recall_queries` held-out rows serve as brute-force recall queries.

    If there are too few held-out rows, all of them are used and training rows fill the remainder.
    """

    target_recall: float = 0.97
    cell_rows: int = 128
    tile_rows: int = 2048
    sample_rows: int = 20_000
    recall_queries: int = 1000
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.target_recall <= 1:
            raise ValueError("the target recall must be above 0 and at most 1")


@dataclass(frozen=True)
class EmbeddingGroups:
    """The output `rows`, the number of cells probed per vector, and the measured recall (1 if no query has a link)."""

    rows: DataFrame
    probes: int
    recall: float


@dataclass(frozen=True)
class _Router:
    """Assigns vectors to cells and balls. `centres` has one row per ball; ball 0 means unassigned."""

    index: MultiIndex
    centres: np.ndarray
    min_cosine: float
    probes: int

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return the cells to probe. Vectors of other dimensions are truncated or padded and get separate cell ids."""
        dim = vectors.shape[1]
        index_dim = self.centres.shape[1]
        resized = np.pad(vectors[:, :index_dim], ((0, 0), (0, max(0, index_dim - dim))))
        return self.index.nearest_cells(resized, self.probes) + dim * self.index.n_cells

    def balls(self, unit_vectors: np.ndarray) -> np.ndarray:
        if unit_vectors.shape[1] != self.centres.shape[1]:
            return np.zeros(len(unit_vectors), np.int32)
        return (
            (unit_vectors @ self.centres.T >= _ball_cosine(self.min_cosine))
            .argmax(axis=1)
            .astype(np.int32)
        )


def group_near_embeddings(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> EmbeddingGroups:
    """Group near-duplicates, linking rows only if their `embedding` cosine similarity is at least `min_cosine`.

    The result has one row per input row: `vec_id`, `n_links` (number of directly linked rows), `component_id` (the
    minimum id in the connected component) and `kept` (whether the row has that id). Other columns are dropped. Null,
    empty and zero vectors, and those with a null or non-finite element, are never linked, nor are vectors of different
    dimensions. A row with a null id has no links and is kept. Duplicate rows link to each other, and distinct vectors
    with the same id may share their links.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("the cosine must be above 0 and at most 1")
    rows = embeddings.select(
        col("vec_id").cast("long"),
        when(_is_valid_embedding(), col("embedding")).alias("vector"),
    )
    points = rows.where("vector IS NOT NULL").groupBy("vector")
    points = materialize(
        points.agg(F.min("vec_id").alias("node"), count("*").alias("copies"))
    )
    n_points = points.count()
    n_reserved = max(_PROBE_SAMPLE_SIZE, settings.recall_queries)
    sample = uniform_sample(
        points.select("node", "vector"),
        n_points,
        n_reserved + settings.sample_rows,
        key="vector",
    )
    nodes, unit_vectors = _filter_to_modal_dimension(sample)
    # Hold out the first rows from training. A small table is split in half.
    n_held_out = max(
        min(n_reserved, len(unit_vectors) // 2),
        len(unit_vectors) - settings.sample_rows,
    )
    router = _fit_router(unit_vectors, n_held_out, n_points, min_cosine, settings)

    queries = slice(settings.recall_queries)
    while (
        recall := _measure_recall(points, router, nodes[queries], unit_vectors[queries])
    ) < settings.target_recall:
        router = replace(router, probes=2 * router.probes)

    routed = materialize(_route_points(points, router))
    links = materialize(
        _links_in_tiles(routed, min_cosine, settings.tile_rows).unionByName(
            _links_in_balls(routed)
        )
    )
    return EmbeddingGroups(
        _join_components_to_rows(rows, points, links), router.probes, recall
    )


def _is_valid_embedding() -> Column:
    is_finite = forall(
        "embedding", lambda value: F.abs(value.cast("double")) < float("inf")
    )
    return (
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )


def _l2_normalise(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalise vectors of equal dimension in double precision, avoiding overflow."""
    values = (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    return values / np.linalg.norm(values, axis=1, keepdims=True)


def _batch_by_dimension(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split the input into small batches, each holding vectors of a single dimension."""
    for batch in batches:
        dims = pc.list_value_length(batch["vector"])
        for dim in pc.unique(dims):
            group = batch.filter(pc.equal(dims, dim))
            yield from (
                group.slice(start, _ROW_BATCH_SIZE)
                for start in range(0, len(group), _ROW_BATCH_SIZE)
            )


def _filter_to_modal_dimension(sample: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the node ids and unit vectors with the most common dimension, or a placeholder for an empty sample."""
    if len(sample) == 0:
        return np.zeros(1, np.int64), np.ones((1, 1))
    dims = pc.list_value_length(sample["vector"])
    modal_rows = sample.filter(pc.equal(dims, pc.mode(dims)[0]["mode"]))
    return modal_rows["node"].to_numpy(), _l2_normalise(modal_rows["vector"])


def _ball_cosine(min_cosine: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return sqrt((1 + min_cosine) / 2) + 1e-9


def _fit_router(
    vectors: np.ndarray,
    n_held_out: int,
    n_points: int,
    min_cosine: float,
    settings: IndexSettings,
) -> _Router:
    """Tune probes on the first `n_held_out` unit vectors and fit the index on the rest. A single vector does both."""
    rng = np.random.default_rng(settings.seed)
    held_out = vectors[: max(1, n_held_out)]
    train = vectors[n_held_out:]
    n_centroids = max(
        1,
        min(
            ceil(sqrt(n_points / settings.cell_rows)),
            len(train) // _SAMPLE_ROWS_PER_CENTROID,
        ),
    )
    index = fit_multi_index(train, n_centroids, rng)
    vectors = vectors[:_BALL_SAMPLE]
    adj = vectors @ vectors.T >= min_cosine
    centres = [np.zeros(vectors.shape[1])]
    while (
        len(centres) <= _MAX_BALLS
        and (members := adj[adj.sum(axis=1).argmax()].copy()).sum() >= _MIN_BALL_SAMPLE
    ):
        centre = vectors[members].mean(axis=0)
        centres.append(centre / np.linalg.norm(centre))
        adj[members], adj[:, members] = False, False
    probes = probes_for_recall(
        index, held_out[:_PROBE_SAMPLE_SIZE], min_cosine, settings.target_recall, rng
    )
    return _Router(index, np.array(centres), min_cosine, probes)


def _measure_recall(
    points: DataFrame, router: _Router, query_ids: np.ndarray, queries: np.ndarray
) -> float:
    """Measure the router's recall against a batched brute-force comparison of the queries with all points.

    Return the lower of overall recall and mean per-query recall, so that a large cluster cannot mask missed links.
    """
    query_cells = router.cells(queries)
    query_balls = router.balls(queries)

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_true, n_found = np.zeros((2, len(queries)), np.int64)
        for batch in _batch_by_dimension(batches):
            unit_vectors = _l2_normalise(batch["vector"])
            is_link = (queries @ unit_vectors.T >= router.min_cosine) & (
                query_ids[:, None] != batch["node"].to_numpy()
            )
            linked = unit_vectors[is_link.any(axis=0)]
            pairs = np.argwhere(is_link[:, is_link.any(axis=0)])
            cells = router.cells(linked)
            balls = router.balls(linked)
            for start in range(0, len(pairs), _PAIR_BATCH_SIZE):
                query_idx, row_idx = pairs[start : start + _PAIR_BATCH_SIZE].T
                in_same_ball = (query_balls[query_idx] == balls[row_idx]) & (
                    balls[row_idx] > 0
                )
                is_found = in_same_ball | (
                    min_probes_per_pair(query_cells[query_idx], cells[row_idx]) < np.inf
                )
                n_true += np.bincount(query_idx, minlength=len(queries))
                n_found += np.bincount(query_idx[is_found], minlength=len(queries))
        query_idx = np.flatnonzero(n_true)
        yield pa.record_batch(
            {
                "query": query_idx,
                "n_true": n_true[query_idx],
                "n_found": n_found[query_idx],
            }
        )

    return (
        points.where(size("vector") == queries.shape[1])
        .mapInArrow(count_links, "query bigint, n_true bigint, n_found bigint")
        .groupBy("query")
        .agg(F.sum("n_true").alias("n_true"), F.sum("n_found").alias("n_found"))
        .selectExpr("least(sum(n_found) / sum(n_true), avg(n_found / n_true), 1D)")
        .first()[0]
    )


def _route_points(points: DataFrame, router: _Router) -> DataFrame:
    """Add each point's `ball` and its nearest `cells`."""

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _batch_by_dimension(batches):
            unit_vectors = _l2_normalise(batch["vector"])
            cells = pa.array(list(router.cells(unit_vectors)), pa.list_(pa.int64()))
            yield batch.append_column(
                "ball", pa.array(router.balls(unit_vectors))
            ).append_column("cells", cells)

    return points.mapInArrow(
        route_batches, f"{points.schema.toDDL()}, ball int, cells array<bigint>"
    )


def _links_in_balls(routed: DataFrame) -> DataFrame:
    members = routed.where("ball > 0")
    ball_stats = members.groupBy("ball").agg(
        F.sum("copies").alias("size"), F.min("node").alias("root")
    )
    return members.join(broadcast(ball_stats), "ball").selectExpr(
        "node", "root", "size - copies AS n_links"
    )


def _links_in_tiles(routed: DataFrame, min_cosine: float, tile_rows: int) -> DataFrame:
    """Return the link count and local component `root` of each linked `node` in each tile.

    A cell of at most `tile_rows` rows is a single tile. In larger cells, the rows of each `kind` are hash-partitioned
    into blocks, and each pair of blocks forms a tile unless both hold probe rows or both belong to the same ball.
    """
    cell_points = routed.selectExpr(
        "*", "explode(filter(cells, cell -> cell >= cells[0])) AS cell"
    ).selectExpr(
        "cell", "node", "copies", "vector", "2 * ball + int(cell != cells[0]) AS kind"
    )
    blocks_per_kind = map_from_entries(
        collect_list(struct("kind", F.ceil(col("count") / tile_rows)))
    )
    oversized_cells = (
        cell_points.groupBy("cell", "kind")
        .count()
        .groupBy("cell")
        .agg(F.sum("count").alias("size"), blocks_per_kind.alias("blocks"))
        .where(col("size") > tile_rows)
        .drop("size")
    )
    peer_kinds = "filter(map_keys(blocks), other -> (kind & other & 1) = 0 AND (kind < 2 OR kind div 2 != other div 2))"
    peer_blocks = f"transform({peer_kinds}, other -> sequence(other, (blocks[other] - 1) * {_KINDS} + other, {_KINDS}))"
    tile_keys = ("cell", "low_block", "high_block")
    return (
        skew_safe_join(
            cell_points, materialize(oversized_cells), ["cell"], spread_by=["node"]
        )
        .withColumn(
            "block",
            expr(f"coalesce(pmod(xxhash64(node), blocks[kind]) * {_KINDS} + kind, 0)"),
        )
        .withColumn(
            "partner", explode(expr(f"coalesce(flatten({peer_blocks}), array(0L))"))
        )
        .withColumns(
            {
                "low_block": least("block", "partner"),
                "high_block": greatest("block", "partner"),
            }
        )
        .drop("blocks", "partner")
        .repartition(get_shuffle_partitions(routed.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .applyInArrow(
            lambda tile: _verify_tile_links(tile, min_cosine),
            "node bigint, root bigint, n_links bigint",
        )
    )


def _verify_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    tile = tile.sort_by("node")
    nodes, copies, kinds, blocks = (
        tile[name].to_numpy() for name in ("node", "copies", "kind", "block")
    )
    balls, is_primary = kinds // 2, kinds % 2 == 0
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    left = np.flatnonzero(is_primary if low == high else blocks == low)
    right = np.flatnonzero(blocks == high)

    unit_vectors = _l2_normalise(tile["vector"])
    is_link = unit_vectors[left] @ unit_vectors[right].T >= min_cosine
    is_link &= (balls[left, None] != balls[right]) | (balls[right] == 0)
    if low == high:
        is_link &= (left[:, None] < right) | ~is_primary[right]
    rows, columns = np.nonzero(is_link)
    src, dst = left[rows], right[columns]

    n_links = (
        np.bincount(src, copies[dst], len(nodes))
        + np.bincount(dst, copies[src], len(nodes))
    ).astype(np.int64)
    roots = nodes[union_edges(np.arange(len(nodes)), src, dst)]
    has_links = n_links > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "root": roots[has_links],
            "n_links": n_links[has_links],
        }
    )


def _join_components_to_rows(
    rows: DataFrame, points: DataFrame, links: DataFrame
) -> DataFrame:
    """Join link counts and component ids from the distinct vectors back to all rows, keyed on a 128-bit vector hash."""
    hash_cols = [xxhash64(lit(seed), "vector").alias(f"hash{seed}") for seed in (1, 2)]
    counts = materialize(links.groupBy("node").agg(F.sum("n_links").alias("n_links")))
    edges = links.selectExpr("node AS src", "root AS dst")
    linked = counts.join(
        min_value_in_component(counts.selectExpr("node", "node AS value"), edges).hint(
            "merge"
        ),
        "node",
    )
    lookup = (
        points.select(*hash_cols, "node", "copies")
        .join(linked.hint("merge"), "node", "left")
        .selectExpr(
            "hash1",
            "hash2",
            "copies - 1 + zeroifnull(n_links) AS n_links",
            "coalesce(lowest, node) AS lowest",
        )
        .where("n_links > 0")
    )
    return (
        skew_safe_join(
            rows.select("vec_id", *hash_cols),
            materialize(lookup),
            ["hash1", "hash2"],
            spread_by=["vec_id"],
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(lowest, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )
