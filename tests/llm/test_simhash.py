"""Tests comparing SimHash fingerprints, tree searches and near-duplicate groups with brute-force results."""

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from milepost.llm import simhash
from milepost.llm.components import min_value_in_component
from milepost.llm.vantage_tree import VantagePointTree, find_pairs_within_distance
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows, table


def plain_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[start : start + 4]), 42)
        for start in range(max(len(words) - 3, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def generate_clustered_fingerprints(n_points: int) -> np.ndarray:
    """Generate one dense cluster, random fingerprints, and random walks from them that flip a few bits per step."""
    rng, points = random.Random(9), list(range(200))
    while len(points) < n_points:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(3, 5)))
        points.append(
            points[-1] ^ flip_mask if rng.random() < 0.6 else rng.getrandbits(64)
        )
    return np.unique(np.array(points, np.uint64))


def all_close_pairs(points: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    return list(
        map(
            tuple,
            np.argwhere(
                np.triu(np.bitwise_count(points[:, None] ^ points) <= max_distance, 1)
            ).tolist(),
        )
    )


@pytest.mark.parametrize(
    "text",
    [
        *EDGE_CASE_TEXTS[1:],
        "A b",
        "a B c d e",
        "a a a a a a b",
        generate_text(1, 40_000),
    ],
    ids=range(9),
)
def test_fingerprint_matches_reference(text):
    assert simhash.SimHash().fingerprint(text) % 2**64 == plain_fingerprint(text)


@pytest.mark.parametrize("reach", [0, 4, 9])
def test_tree_search_returns_each_close_pair_with_an_indexed_point_once(reach):
    points = generate_clustered_fingerprints(3000)
    is_indexed = np.arange(len(points)) % 3 > 0
    actual_pairs = [
        tuple(sorted(pair))
        for batch in find_pairs_within_distance(points, is_indexed, reach)
        for pair in zip(*batch)
    ]
    assert sorted(actual_pairs) == [
        pair for pair in all_close_pairs(points, reach) if is_indexed[list(pair)].any()
    ]


def test_triangle_inequality_prunes_most_leaves():
    points = np.random.default_rng(1).integers(0, 2**64, 8000, np.uint64)
    tree = VantagePointTree(points, 8)
    assert sum(
        len(leaf_queries)
        for _, leaf_queries in tree.visits(points, 4, tree.leaves(points))
    ) < 0.15 * 256 * len(points)


@pytest.mark.parametrize("layout", [(10**6, None), (8, 1)], ids=["one tree", "forest"])
def test_sharded_search_preserves_connectivity_with_fewer_edges(spark, layout):
    points = generate_clustered_fingerprints(900)
    nodes = points.view(np.int64).tolist()
    pairs = all_close_pairs(points, 4)
    edges = rows(
        simhash.link_fingerprints(
            table(spark, zip(nodes), "node bigint").coalesce(2), 4, *layout
        )
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, [(nodes[a], nodes[b]) for a, b in pairs]
    )
    assert len(edges) < len(pairs) / 2


@pytest.mark.parametrize(("reach", "key_fields"), [(4, 2), (3, 3)])
def test_forests_with_wider_keys_preserve_connectivity(spark, reach, key_fields):
    points = generate_clustered_fingerprints(300)[180:]
    nodes = points.view(np.int64).tolist()
    pairs = all_close_pairs(points, reach)
    edges = rows(
        simhash.link_fingerprints(
            table(spark, zip(nodes), "node bigint").coalesce(2), reach, 8, key_fields
        )
    )
    assert find_connected_components(nodes, edges) == find_connected_components(
        nodes, [(nodes[a], nodes[b]) for a, b in pairs]
    )


def test_key_field_count_grows_with_corpus_to_bound_tree_size():
    corpus_sizes = [0, *(10**power for power in range(14))]
    field_counts = [
        simhash.choose_key_field_count(n_points, 4) for n_points in corpus_sizes
    ]
    assert field_counts == sorted(field_counts) and set(field_counts) == {0, 1, 2, 3}
    assert all(
        n_points / 2 ** (64 * n_fields / (4 + n_fields)) < 10**6
        for n_points, n_fields in zip(corpus_sizes, field_counts)
    )


@pytest.mark.parametrize("task_edges", [10**6, 60], ids=["small", "contracted"])
def test_connected_components_of_path_star_and_random_graphs(
    spark, no_broadcasts, task_edges
):
    rng = random.Random(10)
    edges = [
        *((n, n + 1) for n in range(100)),
        *((200, n) for n in range(201, 400)),
        (7, 7),
        (1, 0),
    ]
    edges += [tuple(rng.sample(range(500, 600), 2)) for _ in range(60)]
    nodes = sorted({node for edge in edges for node in edge})
    values_df = table(spark, zip(nodes, nodes), "node bigint, value bigint")
    components_df = min_value_in_component(
        values_df, table(spark, edges, "src bigint, dst bigint"), task_edges
    )
    assert dict(rows(components_df)) == find_connected_components(nodes, edges)


def test_near_duplicate_groups_match_brute_force(spark):
    texts = [
        f"{generate_text(n % 12, 400)} {generate_text(n, n % 5 * 3)}" for n in range(90)
    ] + [None, " ", generate_text(0, 400).upper()]
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    expected_components = find_connected_components(
        range(len(texts)), all_close_pairs(fingerprints, 4)
    )
    groups_df = simhash.group_near_duplicates(documents(spark, enumerate(texts)))
    assert len(set(expected_components.values())) < len(set(fingerprints)) - 20
    assert rows(groups_df, "doc_id", "component_id", "is_first") == [
        (doc_id, min_id, doc_id == min_id)
        for doc_id, min_id in expected_components.items()
    ]


def test_deduplication_keeps_one_row_per_group_for_edge_cases(spark):
    input_rows = [
        *make_edge_case_rows(generate_text(1, 50)),
        *[(5, "said twice"), (None, "nobody said this")] * 2,
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for doc_id, *_ in rows(deduplicated_df)] == [
        None,
        None,
        -100,
        -100,
        -97,
        -96,
        -95,
        5,
    ]
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
