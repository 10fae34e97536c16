"""Tests that compare the multi-index and its near-duplicate groups against brute-force results."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm.embedding_dedup import IndexSettings, group_near_embeddings
from milepost.llm.multi_index import fit_multi_index
from tests.llm.support import find_connected_components, with_conflicting_columns
from tests.support import rows


def embeddings(spark, input_rows):
    ids = pa.array([row[0] for row in input_rows], pa.int64())
    vectors = [row[1] for row in input_rows]
    return spark.createDataFrame(
        pa.table(
            {"vec_id": ids, "embedding": pa.array(vectors, pa.list_(pa.float64()))}
        )
    )


def compute_exact_adjacency(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)


def test_multi_sequence_traversal_orders_cells_by_distance():
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(300, 9))
    index = fit_multi_index(vectors, 6, rng)
    centroids = np.array(
        [np.r_[first, second] for first in index.first for second in index.second]
    )
    cells_by_distance = np.linalg.norm(vectors[:, None] - centroids, axis=2).argsort(
        axis=1
    )
    for n in (1, 4, 20, 100):
        assert (index.nearest_cells(vectors, n) == cells_by_distance[:, :n]).all()


def test_near_threshold_links_meet_recall_without_false_positives(spark):
    rng = np.random.default_rng(13)
    originals = rng.normal(size=(1500, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.32, originals.shape)])
    settings = IndexSettings(cell_rows=16)
    result = group_near_embeddings(
        embeddings(spark, [*enumerate(vectors.tolist())]), settings=settings
    )
    n_links = np.array(rows(result.rows, "vec_id", "n_links"))[:, 1]
    expected = compute_exact_adjacency(vectors).sum(axis=1)
    assert 1000 < expected.sum() < 2500 and (n_links <= expected).all()
    assert n_links.sum() / expected.sum() == pytest.approx(result.recall, abs=0.02)
    assert result.recall >= 0.97 and result.probes < 100


def test_meets_target_recall_on_table_much_larger_than_sample(spark):
    rng = np.random.default_rng(15)
    originals = rng.normal(size=(10_000, 64))
    vectors = np.vstack([originals, originals + rng.normal(0, 0.36, originals.shape)])
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = np.concatenate(
        [
            (block @ unit_vectors.T >= 0.95).sum(axis=1) - 1
            for block in np.split(unit_vectors, 20)
        ]
    )
    settings = IndexSettings(cell_rows=16, sample_rows=250)
    result = group_near_embeddings(
        embeddings(spark, [*enumerate(vectors.tolist())]), settings=settings
    )
    n_links = np.array(rows(result.rows, "vec_id", "n_links"))[:, 1]
    assert expected.sum() > 2000 and (n_links <= expected).all()
    assert n_links.sum() / expected.sum() == pytest.approx(result.recall, abs=0.02)
    assert n_links.sum() / expected.sum() >= settings.target_recall


def test_counts_each_link_once_with_skewed_cells_dense_clusters_and_duplicates(
    spark, no_broadcasts
):
    rng = np.random.default_rng(14)
    noise_scales = np.repeat([0, 0.03, 0.15, 0.3, 5], [40, 250, 150, 80, 80])[:, None]
    vectors = rng.permutation(
        rng.normal(size=16) + noise_scales * rng.normal(size=(600, 16))
    )
    settings = IndexSettings(target_recall=1, tile_rows=60)
    result = group_near_embeddings(
        embeddings(spark, [*enumerate(vectors.tolist())]), settings=settings
    )
    adjacency = compute_exact_adjacency(vectors)
    component_ids = find_connected_components(
        range(600), np.argwhere(adjacency).tolist()
    )
    assert rows(result.rows) == [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]


def test_handles_edge_case_vectors_and_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    valid_rows = [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [2.0, 2.0, 0.1]),
        (24, [5.0]),
    ]
    input_rows = [
        *enumerate(invalid_vectors * 2),
        *valid_rows,
        (25, [1.0, -1.0]),
        (25, [1.0, -1.0]),
        (None, [1.0, 1.0]),
    ]
    assert rows(
        group_near_embeddings(
            with_conflicting_columns(embeddings(spark, input_rows))
        ).rows
    ) == [
        (None, 0, None, True),
        *((n, 0, n, True) for n in range(12)),
        *[
            (20, 1, 20, True),
            (21, 1, 20, False),
            (22, 1, 22, True),
            (23, 1, 22, False),
            (24, 0, 24, True),
        ],
        *[(25, 1, 25, True)] * 2,
    ]


@pytest.mark.parametrize(
    "given, n_groups",
    [([], 0), ([(1, None)], 1), ([(1, [2.0]), (2, [3.0]), (3, [-1.0])], 2)],
)
def test_handles_tables_with_few_or_no_valid_vectors(spark, given, n_groups):
    assert (
        group_near_embeddings(embeddings(spark, given)).rows.where("kept").count()
        == n_groups
    )
