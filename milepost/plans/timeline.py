"""Window functions and sessionization over each key's time series, partitioned into time blocks.

Rows must be unique by key and tick (a second, a minute or a row number), which callers ensure with a map-side
aggregation. Each block then holds at most a few thousand rows, even for a hot key.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    explode,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    when,
)

from milepost.functions.arithmetic import bucket, buckets_between, span, as_long

BLOCK = "block"
BLOCK_TICKS = 3600

# A per-row expression and its aggregate function, which must also be able to merge its own partial results.
Measure = tuple[Column, Callable[[str], Column]]


def time_block(tick: str = "time_s") -> Column:
    return bucket(tick, BLOCK_TICKS)


def with_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
    *,
    back: int,
    ahead: int = 0,
    tick: str = "time_s",
    version: str | None = None,
) -> DataFrame:
    """Add window columns with a lookback of at most `back` ticks and a lookahead of at most `ahead` ticks.

    Rows near a block boundary are replicated to the adjacent block as context. Rows outside these bounds may or may
    not be in the window, so `build_columns` must not depend on them. The result keeps the `BLOCK` column and stays
    partitioned by it, so `merge_runs` can follow without a shuffle.

    If `version` is given, rows are deduplicated by key and tick, keeping the highest version. This avoids the
    shuffle of a pre-aggregation, and suits keys that have few rows per tick.
    """
    target_blocks = buckets_between(
        as_long(tick) - ahead, as_long(tick) + back, BLOCK_TICKS
    )
    block_window = Window.partitionBy(*keys, BLOCK).orderBy(tick)
    rows = rows.withColumn(BLOCK, explode(target_blocks))
    if version:
        next_tick = lead(tick).over(block_window.orderBy(tick, version))
        rows = rows.withColumn("is_replaced", next_tick.eqNullSafe(col(tick)))
        rows = rows.where("NOT is_replaced").drop("is_replaced")
    return rows.withColumns(dict(build_columns(block_window))).where(
        col(BLOCK) == time_block(tick)
    )


def earliest(name: str) -> Column:
    """Aggregate a `Measure` by taking the value from the first row of a run."""
    return min_by(name, "time2")


def latest(name: str) -> Column:
    """Aggregate a `Measure` by taking the value from the last row of a run."""
    return max_by(name, "time2")


def merge_runs(
    rows: DataFrame,
    keys: Sequence[str],
    is_same_run: Column,
    measures: Mapping[str, Measure],
    *,
    until: str = "time_s",
) -> DataFrame:
    """Aggregate each maximal run of consecutive rows into one row with its keys, `time1`, `time2` and the measures.

    `rows` must come from `with_bounded_window_columns`. A row spans `time_s` to `until`, and extends the previous
    row's run where `is_same_run` is true. Runs are first aggregated within each block. Only a block's first and last
    partial runs can cross a block boundary, so only those are merged across the key's blocks.
    """
    agg_exprs = [F.max("time2").alias("time2"), *merged(measures)]
    block_window = Window.partitionBy(*keys, BLOCK).orderBy("time_s")
    run_start = when(~coalesce(is_same_run, lit(False)), col("time_s"))
    partial_runs = (
        rows.select(
            *keys,
            BLOCK,
            F.max(run_start).over(_cumulative_window(block_window)).alias("time1"),
            col(until).alias("time2"),
            lead("time_s").over(block_window).isNull().alias("ends_block"),
            *(value.alias(name) for name, (value, _) in measures.items()),
        )
        .groupBy(*keys, BLOCK, "time1")
        .agg(bool_or("ends_block").alias("ends_block"), *agg_exprs)
    )
    is_complete_run = col("time1").isNotNull() & ~col("ends_block")
    boundary_window = Window.partitionBy(*keys, "whole_in").orderBy("time2")
    return (
        partial_runs.withColumn("whole_in", when(is_complete_run, col(BLOCK)))
        .withColumn("time1", F.max("time1").over(_cumulative_window(boundary_window)))
        .groupBy(*keys, "whole_in", "time1")
        .agg(*agg_exprs)
        .drop("whole_in")
    )


def sessions(
    rows: DataFrame, keys: Sequence[str], gap_s: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Sessionize rows with `merge_runs`, starting a new session after a gap of more than `gap_s` seconds."""
    lagged = with_bounded_window_columns(
        rows, keys, lambda w: {"prev_time_s": lag("time_s").over(w)}, back=gap_s
    )
    return merge_runs(lagged, keys, span("prev_time_s", "time_s") <= gap_s, measures)


def slotted_sessions(
    rows: DataFrame, keys: Sequence[str], gap_s: int, measures: Mapping[str, Measure]
) -> DataFrame:
    """Sessionize like `sessions`, but accept raw rows that may have duplicate keys and times.

    All rows in a time slot of `gap_s` seconds belong to the same session, so they are pre-aggregated on the map side.
    """
    values = {name: value for name, (value, _) in measures.items()}
    slots = (
        rows.withColumns(
            {"slot": bucket("time_s", gap_s), "time2": col("time_s"), **values}
        )
        .groupBy(*keys, "slot")
        .agg(
            F.min("time_s").alias("time_s"),
            F.max("time_s").alias("until_s"),
            *merged(measures),
        )
    )
    lagged = with_bounded_window_columns(
        slots,
        keys,
        lambda w: {"prev_until_s": lag("until_s").over(w)},
        back=1,
        tick="slot",
    )
    slot_measures = {
        name: (col(name), agg_func) for name, (_, agg_func) in measures.items()
    }
    return merge_runs(
        lagged,
        keys,
        span("prev_until_s", "time_s") <= gap_s,
        slot_measures,
        until="until_s",
    )


def merged(measures: Mapping[str, Measure]) -> list[Column]:
    """Build an aggregate expression for each measure over the column of the same name."""
    return [agg_func(name).alias(name) for name, (_, agg_func) in measures.items()]


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
