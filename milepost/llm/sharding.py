"""Globally shuffle a corpus of any size with a two-pass external shuffle and split it into shards.

The first pass uses a seeded hash to partition records into buckets that fit in memory. The second runs Fisher-Yates
on each bucket. Concatenating the buckets gives a uniform random permutation of all records (Sanders, 1998).
"""

import random
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import LongType, StructField, StructType

from milepost.llm.scanning import sanitised_text
from milepost.plans.joins import broadcast_if_small
from milepost.sources.workspace import materialize

BUCKET_BYTES = 16 * 2**20

# Approximate memory overhead per record, excluding its text.
_RECORD_BYTES = 128


def shuffle_into_shards(
    docs: DataFrame, num_shards: int, *, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Shuffle rows and add a zero-based `shard` and `slot` (the contiguous row index within the shard).

    Shard sizes differ by at most one row. All rows are preserved, including duplicates and rows with nulls. The
    order depends on the ids, texts, seed and `bucket_bytes`, not on partitioning. The exception is when duplicates
    of an id and text overflow a bucket: those rows are distinguished by their position in the input.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    records = docs.drop("shard", "slot").select(
        struct("*").alias("record"),
        xxhash64(lit(seed), "doc_id", sanitised_text()).alias("lot"),
        (octet_length(sanitised_text()).cast("long") + _RECORD_BYTES).alias("size"),
    )
    # Materialize each record's shuffle key (`lot`) and size so that planning scans the texts only once.
    sizes = materialize(records.select("lot", "size"))
    n_records, n_bytes = sizes.agg(count("*"), F.sum("size")).first()
    bucketed, counts = _assign_buckets(
        records, sizes, ceil((n_bytes or 1) / bucket_bytes), bucket_bytes
    )

    # This unpartitioned window only processes one row per bucket.
    preceding_buckets = Window.orderBy("bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "bucket", zeroifnull(F.sum("n_records").over(preceding_buckets))
    ).toDF("number", "first")
    schema = StructType([records.schema["record"], StructField("position", LongType())])

    def shuffle_bucket(bucket: pa.Table, bucket_info: pa.Table) -> pa.Table:
        # Row order is nondeterministic. Sort by shuffle key first so that task retries produce the same permutation.
        order = np.argsort(bucket["lot"].to_numpy()).tolist()
        fisher_yates(order, random.Random(f"{seed}:{bucket_info['number'][0]}"))
        positions = bucket_info["first"][0].as_py() + np.arange(len(order))
        return pa.table({"record": bucket["record"].take(order), "position": positions})

    shuffled = (
        bucketed.groupBy("bucket")
        .cogroup(offsets.groupBy("number"))
        .applyInArrow(shuffle_bucket, schema)
    )
    shard_expr = f"position * {num_shards} div {max(1, n_records)}"
    shard_start_expr = (
        f"(({shard_expr}) * {n_records} + {num_shards - 1}) div {num_shards}"
    )
    return shuffled.selectExpr(
        "record.*",
        f"int({shard_expr}) AS shard",
        f"position - {shard_start_expr} AS slot",
    )


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the shuffled corpus to a new `path` as Parquet partitioned by `shard`, and return the written data.

    Each file is sorted by `slot`.
    """
    shuffled = shuffle_into_shards(
        docs, num_shards, seed=seed, bucket_bytes=bucket_bytes
    )
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return docs.sparkSession.read.schema(shuffled.schema).parquet(path)


def fisher_yates(items: list, rng: random.Random) -> None:
    """Shuffle a list in place, uniformly at random."""
    for i in range(len(items) - 1, 0, -1):
        j = rng.randrange(i + 1)
        items[i], items[j] = items[j], items[i]


def _assign_buckets(
    records: DataFrame, sizes: DataFrame, n_buckets: int, bucket_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the records with a `bucket` column, and the `n_records` count per bucket.

    `sizes` holds each record's shuffle key (`lot`) and `size`. Rows with the same id and text share a key. If they
    overflow a bucket, all of its rows are salted with their row ids and reassigned. The salted rows are materialized
    so that their keys stay stable if an executor is lost.
    """

    def with_bucket(df: DataFrame) -> DataFrame:
        return df.withColumn("bucket", pmod("lot", lit(n_buckets)))

    is_skewed = F.sum("size") - F.max("size") > 3 * bucket_bytes
    counts = (
        with_bucket(sizes)
        .groupBy("bucket")
        .agg(count("*").alias("n_records"), is_skewed.alias("is_overfull"))
    )
    bucketed = with_bucket(records)
    counts = materialize(counts)
    skewed_buckets = counts.where("is_overfull").select("bucket")
    if skewed_buckets.count() == 0:
        return bucketed, counts
    skewed_buckets = broadcast_if_small(skewed_buckets)
    salted_key = xxhash64("lot", monotonically_increasing_id())
    salted = with_bucket(
        materialize(
            bucketed.join(skewed_buckets, "bucket", "left_semi").withColumn(
                "lot", salted_key
            )
        )
    )
    partial_counts = (
        counts.where("NOT is_overfull")
        .select("bucket", "n_records")
        .union(salted.groupBy("bucket").count())
    )
    counts = materialize(
        partial_counts.groupBy("bucket").agg(F.sum("n_records").alias("n_records"))
    )
    return bucketed.join(skewed_buckets, "bucket", "left_anti").union(salted), counts
