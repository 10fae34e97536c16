"""Aggregates over pairs of consecutive rows per key, regardless of the gap between them."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
)

from milepost.plans.timeline import Measure, merged


def aggregate_consecutive_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    build_measures: Callable[[Column, Column], Mapping[str, Measure]],
    *,
    part: str,
) -> DataFrame:
    """Return one row per key with `n_rows` and the measures aggregated over all pairs of consecutive rows.

    `build_measures` receives the previous and current row as structs of the `order_by` columns, and must return
    neutral values when the previous row is null. `part` splits the sort order into consecutive buckets, as in
    `milepost.plans.prefix`. Pairs within a bucket are aggregated in the task that sorts it; only its first and last
    rows are shuffled again, to form the pairs that cross bucket boundaries.
    """
    bucket_window = Window.partitionBy(*keys, part).orderBy(*order_by)
    bucket_measures = build_measures(col("previous"), col("current"))
    agg_exprs = merged(bucket_measures)
    bucket_aggregates = (
        rows.withColumn("current", struct(*order_by))
        .withColumns(
            {
                "previous": lag("current").over(bucket_window),
                "row_no": row_number().over(bucket_window),
            }
        )
        .withColumns({name: value for name, (value, _) in bucket_measures.items()})
        .groupBy(*keys, part)
        .agg(
            struct(*(min_by(name, "row_no").alias(name) for name in order_by)).alias(
                "first"
            ),
            struct(*(max_by(name, "row_no").alias(name) for name in order_by)).alias(
                "last"
            ),
            count("*").alias("n_rows"),
            *agg_exprs,
        )
    )
    boundary_measures = build_measures(col("previous"), col("first"))
    partial_results = array(
        struct("n_rows", *bucket_measures),
        struct(
            lit(0).alias("n_rows"),
            *(value.alias(name) for name, (value, _) in boundary_measures.items()),
        ),
    )
    return (
        bucket_aggregates.withColumn(
            "previous", lag("last").over(Window.partitionBy(*keys).orderBy(part))
        )
        .select(*keys, inline(partial_results))
        .groupBy(*keys)
        .agg(F.sum("n_rows").alias("n_rows"), *agg_exprs)
    )
