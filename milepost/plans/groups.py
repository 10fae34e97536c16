"""Grouped aggregations that reduce data on the map side before the shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    grouping_id,
    lit,
    max_by,
    row_number,
    when,
)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Return the row with the highest `version_col` per key. Rows with equal key and version must be identical."""
    value_cols = [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(*(max_by(name, version_col).alias(name) for name in value_cols))
        .select(*df.columns)
    )


def get_top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per key, numbered in `rank_no`. Each task shuffles only its local top `k` per key."""
    rank_no = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank_no).where(col("rank_no") <= k)


def summarise_distribution(
    df: DataFrame, keys: Sequence[str], column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute `n`, `mean` and exact percentiles of a low-cardinality integer column per key.

    Percentiles use the nearest-rank method: the smallest value whose cumulative frequency reaches the given
    percentage. Only each key's histogram is sorted, never the input rows.
    """
    window = Window.partitionBy(*keys)
    histogram = (
        df.groupBy(*keys, column)
        .count()
        .withColumns(
            {
                "up_to": F.sum("count").over(window.orderBy(column)),
                "total": F.sum("count").over(window),
            }
        )
    )
    return histogram.groupBy(*keys).agg(
        F.sum("count").alias("n"),
        (F.sum(col(column) * col("count")) / F.sum("count")).alias("mean"),
        *(
            F.min(
                when(col("up_to") * 100 >= col("total") * percent, col(column))
            ).alias(name)
            for name, percent in percents.items()
        ),
    )


def rollup_level(*level_names: str) -> Column:
    """Return the `level` column of a rollup, given level names ordered from the finest grain to the grand total."""
    return lit(list(level_names))[bit_count(grouping_id())].alias("level")
