"""Near-duplicate detection using SimHash (Charikar, 2002) and exact range search in vantage-point trees.

Fingerprints are deduplicated first, so any number of copies becomes a single point. The top levels of a tree, fitted
on a bounded sample, partition the points into shards. A point near a boundary is also replicated to the later shards
that the triangle inequality cannot rule out, so every close pair shares at least one shard. Each shard searches a
local tree and emits one edge per linked point instead of all matching pairs.

A single tree prunes too little for millions of points. However, when split into `max_distance + k` bit fields, close
fingerprints match in at least `k` (Manku, Jain and Das Sarma, 2007). A large corpus therefore uses a forest, with one
tree per value of each combination of `k` fields. `k` grows with the corpus to keep the trees small and does not
affect which points are linked.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, islice, pairwise, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct
from xxhash import xxh64_intdigest

from milepost.llm.characters import mix64
from milepost.llm.components import min_value_in_component, union_edges
from milepost.llm.scanning import scan_as_struct, temp_column_name, text_hash
from milepost.llm.selection import only, exclude_documents
from milepost.llm.training import uniform_sample
from milepost.llm.vantage_tree import (
    VantagePointTree,
    find_pairs_within_distance,
    compute_tree_depth,
)
from milepost.plans.joins import skew_safe_join
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import materialize

SHARD_POINTS = 250_000
SAMPLE_POINTS = 8192

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_PAIR_BATCH_SIZE = 2**20
# A single tree is split into at least 2**4 shards.
_MIN_DEPTH = 4
_MAX_KEY_FIELDS = 3
# Approximate cost model: the exponent for searching n points, the cost per shuffled point and the cost per shard.
_SEARCH_POWER = 0.75
_POINT_COST = 1000
_SHARD_COST = 500_000


@dataclass(frozen=True)
class SimHash:
    """SimHash over shingles of `shingle_words` words, matching within a Hamming distance of `max_distance`."""

    shingle_words: int = 4
    max_distance: int = 4

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 <= self.max_distance < 64:
            raise ValueError(
                "shingles need a word, and the distance must be from 0 to 63"
            )

    def fingerprint(self, text: str) -> int:
        """Return the bits set in more than half of the shingles' XXH64 hashes, as a signed 64-bit integer.

        Lowercasing and whitespace splitting are ASCII-only. A text with fewer than `shingle_words` words forms a
        single shingle, and a text with no words returns 0.
        """
        words = text.encode().lower().split()
        width = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
        )
        hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
        bit_counts = np.zeros(64, np.int64)
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bit_counts += (
                np.unpackbits(batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
        return int.from_bytes(
            np.packbits(2 * bit_counts > len(words) - width + 1).tobytes(),
            "little",
            signed=True,
        )


def group_near_duplicates(
    docs: DataFrame, rule: SimHash = SimHash(), *, shard_points: int = SHARD_POINTS
) -> DataFrame:
    """Return `doc_id`, `text_hash`, `fingerprint`, `component_id` and `is_first` for each input row.

    `component_id` is the smallest id in the connected component, or null if all its ids are null. `is_first` flags
    the group's representative document and its exact duplicates; ties on id are broken by the lowest text hash.
    Null and empty texts have fingerprint 0 and are matched like any other text. Other columns are dropped.
    """
    scan_result = scan_as_struct(
        lambda texts: {"fingerprint": [rule.fingerprint(text) for text in texts]},
        "fingerprint bigint",
    )
    fingerprints = materialize(
        docs.select("doc_id", text_hash(), scan_result["fingerprint"].alias("node"))
    )
    sort_key = struct(isnull("doc_id").alias("is_nameless"), "doc_id", "text_hash")
    points = materialize(
        fingerprints.groupBy("node").agg(
            F.min(sort_key).alias("value"), count("*").alias("copies")
        )
    )
    linked = min_value_in_component(
        points,
        link_fingerprints(points.select("node"), rule.max_distance, shard_points),
    )
    representatives = (
        linked.union(points.where("copies > 1").select("node", "value"))
        .groupBy("node")
        .agg(F.min("lowest").alias("first"))
    )
    representative = coalesce("first", sort_key)
    return skew_safe_join(
        fingerprints,
        materialize(representatives),
        ["node"],
        spread_by=["doc_id", "text_hash"],
    ).select(
        "doc_id",
        "text_hash",
        col("node").alias("fingerprint"),
        representative["doc_id"].alias("component_id"),
        (representative == sort_key).alias("is_first"),
    )


def drop_near_duplicates(docs: DataFrame, rule: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one unchanged row per group: its representative, or an arbitrary copy if that is duplicated."""
    groups = group_near_duplicates(docs, rule)
    duplicates = materialize(
        groups.groupBy("doc_id", "text_hash", "is_first")
        .count()
        .where("NOT is_first OR count > 1")
    )
    unique_docs = exclude_documents(docs, duplicates)
    duplicated_representatives = duplicates.where("is_first")
    if duplicated_representatives.count() == 0:
        return unique_docs
    hash_col = temp_column_name()
    deduplicated = (
        only(docs, duplicated_representatives)
        .withColumn(hash_col, text_hash())
        .dropDuplicates(["doc_id", hash_col])
    )
    return unique_docs.union(deduplicated.drop(hash_col))


def link_fingerprints(
    points: DataFrame,
    max_distance: int,
    shard_points: int = SHARD_POINTS,
    key_fields: int | None = None,
) -> DataFrame:
    """Return edges (`src`, `dst`) between the distinct fingerprints in `node`.

    The edges yield the same connected components as all pairs within `max_distance`. Points in a tree match in
    `key_fields` bit fields, which defaults to the count with the lowest estimated cost; 0 uses a single tree.
    """
    n_points = points.count()
    if key_fields is None:
        key_fields = choose_key_field_count(n_points, max_distance)
    sample = (
        uniform_sample(points, n_points, SAMPLE_POINTS, key="node")["node"]
        .to_numpy()
        .view(np.uint64)
    )
    forest = _build_routing_trees(
        sample, n_points, _key_masks(max_distance, key_fields), shard_points
    )

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            for mask, tree in forest:
                non_key_bits = nodes.view(np.uint64) & ~mask
                primary_leaves = tree.leaves(non_key_bits)
                tree_ids = mix64(mix64(nodes.view(np.uint64) & mask) + mask)
                for leaf, rows in tree.visits(
                    non_key_bits, max_distance, primary_leaves
                ):
                    shards = mix64(tree_ids[rows] + np.uint64(leaf)).view(np.int64)
                    yield pa.record_batch(
                        {
                            "shard": shards,
                            "node": nodes[rows],
                            "is_resident": primary_leaves[rows] == leaf,
                        }
                    )

    return (
        points.mapInArrow(
            route_to_shards, "shard bigint, node bigint, is_resident boolean"
        )
        .repartition(get_shuffle_partitions(points.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(
            lambda shard: _link_shard(shard, max_distance), "src bigint, dst bigint"
        )
    )


def choose_key_field_count(n_points: int, max_distance: int) -> int:
    """Return the cheapest key field count. More fields give smaller trees but replicate each point to more trees."""

    def cost_per_point(key_fields: int) -> float:
        n_fields = max(1, max_distance + key_fields)
        tree_points = max(1, n_points / 2 ** (64 * key_fields / n_fields))
        return comb(n_fields, key_fields) * (
            tree_points**_SEARCH_POWER + _POINT_COST + _SHARD_COST / tree_points
        )

    return min(range(_MAX_KEY_FIELDS + 1), key=cost_per_point)


def _key_masks(max_distance: int, key_fields: int) -> list[np.uint64]:
    """Return bitmasks such that any two fingerprints within `max_distance` are equal under at least one mask."""
    n_fields = max(1, max_distance + key_fields)
    field_masks = [
        2**high - 2**low
        for low, high in pairwise(64 * i // n_fields for i in range(n_fields + 1))
    ]
    return [np.uint64(sum(subset)) for subset in combinations(field_masks, key_fields)]


def _build_routing_trees(
    sample: np.ndarray, n_points: int, masks: list[np.uint64], shard_points: int
) -> list[tuple[np.uint64, VantagePointTree]]:
    """Build the top tree levels that route points to shards, returning one (mask, tree) pair per key mask."""
    forest = []
    for mask in masks:
        # Fingerprint bits are biased, so size trees by the sampled key collision rate instead of assuming uniform keys.
        key_counts = np.unique(sample & mask, return_counts=True)[1]
        collision_rate = max(
            0.5 ** int(mask).bit_count(),
            (key_counts * (key_counts - 1)).sum() / max(1, len(sample)) ** 2,
        )
        depth = max(
            0 if mask else _MIN_DEPTH,
            compute_tree_depth(n_points * collision_rate, shard_points),
        )
        forest.append((mask, VantagePointTree(sample & ~mask, depth)))
    return forest


def _link_shard(shard: pa.Table, max_distance: int) -> pa.Table:
    """Return an edge from each linked point to the smallest point of its connected component within the shard."""
    shard = shard.sort_by("node")
    nodes = shard["node"].to_numpy()
    roots = np.arange(len(nodes))
    pairs = [np.zeros((2, 0), np.intp)]
    n_pairs = 0
    for matches in find_pairs_within_distance(
        nodes.view(np.uint64), shard["is_resident"].to_numpy(), max_distance
    ):
        pairs.append(np.stack(matches))
        n_pairs += len(matches[0])
        if n_pairs >= _PAIR_BATCH_SIZE:
            roots = union_edges(roots, *np.hstack(pairs))
            pairs = pairs[:1]
            n_pairs = 0
    root_nodes = nodes[union_edges(roots, *np.hstack(pairs))]
    return pa.table(
        {"src": nodes[root_nodes != nodes], "dst": root_nodes[root_nodes != nodes]}
    )
