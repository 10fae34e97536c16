"""Tests that the external shuffle preserves rows, balances shards, and is uniform and reproducible."""

import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from milepost.llm import sharding
from tests.llm.support import (
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows


def assert_balanced_and_contiguous(df, n_shards):
    assignments = rows(df, "shard", "slot")
    sizes = np.bincount([shard for shard, _ in assignments], minlength=n_shards)
    assert len(sizes) == n_shards and np.ptp(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_fisher_yates_permutations_are_uniform():
    rng = random.Random(11)
    permutation_counts = Counter()
    for _ in range(24_000):
        sharding.fisher_yates(items := [0, 1, 2, 3], rng)
        permutation_counts[tuple(items)] += 1
    assert len(permutation_counts) == 24 and all(
        880 < count < 1120 for count in permutation_counts.values()
    )


def test_written_shards_contain_all_rows_in_slot_order(spark, tmp_path):
    input_rows = [
        *((n, generate_text(n, n % 40)) for n in range(300)),
        (300, generate_text(0, 300_000)),
        *make_edge_case_rows("twice"),
    ]
    docs = with_conflicting_columns(documents(spark, input_rows))
    path = str(tmp_path / "shards")
    sharded_df = sharding.write_shards(docs, path, 7, bucket_bytes=200_000)
    assert rows(sharded_df.drop("shard", "slot")) == rows(docs.drop("shard", "slot"))
    assert_balanced_and_contiguous(sharded_df, 7)
    assert all(
        (np.diff(pq.read_table(file)["slot"]) > 0).all()
        for file in tmp_path.glob("shards/*/*.parquet")
    )
    with pytest.raises(AnalysisException):
        sharding.write_shards(docs, path, 7)


def test_shuffle_order_is_random_and_depends_only_on_seed(spark):
    def get_shuffled_ids(records, n_partitions, seed):
        shuffled_df = sharding.shuffle_into_shards(
            documents(spark, records, n_partitions), 4, seed=seed, bucket_bytes=20_000
        )
        return [doc_id for *_, doc_id in rows(shuffled_df, "shard", "slot", "doc_id")]

    input_rows = [(n, "the same text") for n in range(2000)]
    seed1_order = get_shuffled_ids(input_rows, 1, seed=1)
    seed2_order = get_shuffled_ids(input_rows, 1, seed=2)
    assert seed1_order == get_shuffled_ids(input_rows[::-1], 3, seed=1)
    assert (
        np.abs(
            np.corrcoef(
                [range(2000), seed1_order, seed2_order, np.roll(seed1_order, 1)]
            )
            - np.eye(4)
        ).max()
        < 0.08
    )


def test_heavily_duplicated_row_is_distributed_across_buckets(spark):
    docs = documents(spark, [(0 if n % 3 == 0 else n, "text") for n in range(3000)])
    shuffled_df = sharding.shuffle_into_shards(docs, 10, bucket_bytes=10_000)
    assert_balanced_and_contiguous(shuffled_df, 10)
    assert all(
        60 < count < 140
        for _, count in rows(shuffled_df.where("doc_id = 0").groupBy("shard").count())
    )


@pytest.mark.parametrize("n_rows", [0, 3])
def test_fewer_rows_than_shards(spark, tmp_path, n_rows):
    sharded_df = sharding.write_shards(
        documents(spark, [(n, None) for n in range(n_rows)]), str(tmp_path / "out"), 24
    )
    assert (
        len(set(rows(sharded_df.where("slot = 0"), "shard")))
        == sharded_df.count()
        == n_rows
    )
