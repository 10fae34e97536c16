"""Cumulative aggregates over all preceding rows of a key, without shuffling the whole key to one task.

The sort order is split into consecutive buckets. A window runs within each bucket, and the aggregate of the earlier
buckets is joined in from a table with one row per key and bucket. The bucket column, `part`, must be non-decreasing
in the sort order: use a time block if a key has at most one row per second, or else a range from `with_range_no`.
"""

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    greatest,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from milepost.session import get_shuffle_partitions

RANGE_NO = "range_no"

# Use several ranges per task to even out the random variation in range size.
_RANGES_PER_TASK = 16
_MAX_RANGES = 50_000


def with_range_no(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add `RANGE_NO`, which buckets rows into similarly sized ranges of the non-null integer `order_by` columns.

    The boundaries come from a small sample and are fixed in the query plan. Unlike `repartitionByRange` partitions,
    the ranges are therefore deterministic across query branches and task retries.
    """
    sample_size = min(
        _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession), _MAX_RANGES
    )
    sample = _sample_distinct_rows(rows, order_by, sample_size) or [[0] * len(order_by)]
    # Process columns from last to first, adding the current range number to the next column as a fractional tiebreaker.
    # Fractions stay below 0.5, so rounding to a double may merge adjacent values but never reorders them.
    scale = 2.0 * (len(sample) + 1)
    sampled_ranges = np.zeros(len(sample))
    bucketed = rows.withColumn(RANGE_NO, lit(0))
    for name, sampled_values in reversed(
        list(zip(order_by, np.array(sample, dtype=float).T))
    ):
        boundaries, boundary_index = np.unique(
            sampled_values + sampled_ranges / scale, return_inverse=True
        )
        sampled_ranges = boundary_index + 1
        with_position = bucketed.withColumn(
            "position", col(name) + col(RANGE_NO) / scale
        ).drop(RANGE_NO)
        bucketizer = Bucketizer(
            splits=[-np.inf, *boundaries, np.inf],
            inputCol="position",
            outputCol=RANGE_NO,
        )
        bucketed = bucketizer.transform(with_position)
    # The range is never null. Marking it non-nullable stops joins from adding a null filter that reruns the Bucketizer.
    return bucketed.select(
        *rows.columns, coalesce(col(RANGE_NO).cast("int"), lit(0)).alias(RANGE_NO)
    )


def _sample_distinct_rows(
    rows: DataFrame, columns: Sequence[str], size: int
) -> list[Row]:
    """Sample up to `size` distinct rows in one pass by taking the row with the lowest hash in each hash bucket."""
    row_hash = xxhash64(*columns)
    sample = rows.groupBy(pmod(row_hash, lit(size))).agg(
        *(min_by(name, row_hash).alias(name) for name in columns)
    )
    return sample.select(*columns).collect()


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    *,
    part: str,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number per key as `output_col`.

    To resume an earlier numbering, pass `counted` with the keys and their last assigned number in `output_col`.
    """
    # Counting the non-null sort columns lets both branches reuse one shuffle of just those columns and the keys.
    counts = rows.groupBy(*keys, part).agg(
        expr(f"count({', '.join(order_by)})").alias(output_col)
    )
    if counted is not None:
        # The earlier counts have a null `part`, so they sort before every bucket.
        counts = counts.unionByName(
            counted.select(*keys, output_col), allowMissingColumns=True
        )
    offsets = counts.select(
        *keys,
        part,
        F.sum(output_col).over(_preceding_rows_window(keys, [part])).alias("offset"),
    )
    return (
        rows.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*keys, part).orderBy(*order_by)),
        )
        .join(
            offsets.where(col("offset").isNotNull()).hint("merge"),
            [*keys, part],
            "left",
        )
        .withColumn(output_col, col(output_col) + coalesce("offset", lit(0)))
        .drop("offset")
    )


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Mapping[str, Column],
    *,
    part: str,
) -> DataFrame:
    """Add the maximum of each value over the key's preceding rows, or null if there is none.

    For a struct that starts with the `order_by` columns, this gives the latest preceding row (an as-of lookup).
    """
    bucket_maxes = rows.groupBy(*keys, part).agg(
        *(F.max(value).alias(name) for name, value in values.items())
    )
    preceding_max_cols = (
        F.max(name).over(_preceding_rows_window(keys, [part])).alias(name)
        for name in values
    )
    preceding_maxes = bucket_maxes.select(
        *keys, part, struct(*preceding_max_cols).alias("carried")
    )
    return (
        rows.withColumns(
            {
                name: F.max(value).over(_preceding_rows_window([*keys, part], order_by))
                for name, value in values.items()
            }
        )
        .join(preceding_maxes.hint("merge"), [*keys, part], "left")
        .withColumns({name: greatest(name, f"carried.{name}") for name in values})
        .drop("carried")
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
