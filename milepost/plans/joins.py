"""Size-checked broadcast joins and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
LOOKUP_ROWS_PER_SALT = 250_000

# Per-row hash table overhead, excluding column data.
_HASH_ENTRY_BYTES = 48


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within the limit, and a sort-merge hint otherwise.

    Adaptive query execution splits skewed partitions in a sort-merge join. The input should be cheap to compute twice.
    """
    return broadcast(rows) if is_broadcastable(rows) else rows.hint("merge")


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter rows before a shuffle with a broadcast semi join on `keys_df`, if it is small enough.

    This is only an optimization: if `keys_df` is too large to broadcast, all rows are returned, so callers must not
    rely on it for correctness.
    """
    return (
        rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if is_broadcastable(keys_df)
        else rows
    )


def skew_safe_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Left or inner join `rows`, which may have hot keys, to a lookup `table` with few rows per key.

    A small table is broadcast. Otherwise each hot key is salted into buckets of about `LOOKUP_ROWS_PER_SALT` rows by
    hashing the `spread_by` columns, and its lookup rows are replicated to every bucket. Both sides should be cheap to
    compute twice.
    """
    if is_broadcastable(table):
        return rows.join(broadcast(table), list(keys), how)
    salt_counts = rows.groupBy(*keys).agg(
        ceil(count("*") / LOOKUP_ROWS_PER_SALT).alias("shares")
    )
    hot_keys = materialize(salt_counts.where("shares > 1"))
    if hot_keys.isEmpty():
        return rows.join(table.hint("merge"), list(keys), how)
    hot_keys, num_salts = broadcast_if_small(hot_keys), coalesce("shares", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(keys), "left")
            .withColumn("salt", salt)
            .drop("shares")
        )

    salted_rows = add_salt(rows, pmod(xxhash64(*spread_by), num_salts))
    replicated_table = add_salt(table, explode(sequence(lit(0), num_salts - 1)))
    return salted_rows.join(replicated_table.hint("merge"), [*keys, "salt"], how).drop(
        "salt"
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated hash table size of `rows` is within `MAX_BROADCAST_BYTES`.

    The estimate assumes that columns hold numbers, strings or collections of numbers.
    """
    row_bytes = lit(_HASH_ENTRY_BYTES + 8 * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, StringType):
            row_bytes += zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType | MapType):
            row_bytes += 16 * zeroifnull(size(field.name))
        elif isinstance(field.dataType, StructType):
            row_bytes += 8 * (1 + len(field.dataType))
    return rows.agg(zeroifnull(F.sum(row_bytes))).collect()[0][0] <= MAX_BROADCAST_BYTES


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], *, rows_per_salt: int = 1000
) -> DataFrame:
    """Inner join on keys that may be hot on both sides, where the output rather than the input is skewed.

    On each side, a hot key is salted into buckets of about `rows_per_salt` rows, and each pair of left and right
    buckets gets its own join key. Other keys are not replicated. Both sides are read twice, and neither should
    contain duplicate rows.
    """
    tagged_keys = left.selectExpr(*keys, "true AS is_left").union(
        right.selectExpr(*keys, "false AS is_left")
    )
    hot_keys = (
        tagged_keys.groupBy(*keys)
        .agg(
            ceil(count_if("is_left") / rows_per_salt).alias("left_shares"),
            ceil(count_if(~col("is_left")) / rows_per_salt).alias("right_shares"),
        )
        .where("left_shares > 1 OR right_shares > 1")
    )
    hot_keys = broadcast_if_small(materialize(hot_keys))

    def add_salts(rows: DataFrame, own_side: str, other_side: str) -> DataFrame:
        num_own_salts, num_other_salts = (
            greatest(f"{side}_shares", lit(1)) for side in (own_side, other_side)
        )
        return rows.join(hot_keys, list(keys), "left").select(
            *rows.columns,
            pmod(xxhash64(*rows.columns), num_own_salts).alias(f"{own_side}_salt"),
            explode(sequence(lit(0), num_other_salts - 1)).alias(f"{other_side}_salt"),
        )

    join_keys = [*keys, "left_salt", "right_salt"]
    # A fixed number of partitions keeps small inputs with a large output from being coalesced into one task.
    salted_left = add_salts(left, "left", "right").repartition(
        get_shuffle_partitions(left.sparkSession), *join_keys
    )
    return salted_left.join(
        add_salts(right, "right", "left").hint("merge"), join_keys
    ).drop("left_salt", "right_salt")
