"""Traffic metrics by segment: volume, speed, travel times and congestion.

A *cell* groups all reports for one highway, direction, segment and minute.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    min_by,
    struct,
    when,
)

from milepost.functions.arithmetic import bucket, span, as_long
from milepost.functions.event_time import time_window, window_start
from milepost.functions.road import is_moving, is_stationary
from milepost.operators.tracks import merge_chains, linked_tracks, build_links
from milepost.plans.components import grid_node_id, with_component
from milepost.plans.groups import summarise_distribution
from milepost.plans.timeline import earliest, latest, with_bounded_window_columns
from milepost.rules import (
    JAM_MPH,
    MINUTE_S,
    REPORT_INTERVAL_S,
    TRAFFIC_WINDOW,
    TRAVEL_LANES,
    SlidingWindow,
)
from milepost.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from milepost.sources.workspace import materialize

CELL_KEYS = (*SEGMENT_KEYS, "minute_no")

# Minimum speed drop within one reporting interval that counts as hard braking.
HARD_BRAKE_MPH = 40

# Tile size for partitioning the graph of congested cells. A tile holds at most two edges per cell.
_TILE_MINUTES = 1440
_TILE_SEGS = 128


def minute_no(time_col: str = "time_s") -> Column:
    return bucket(time_col, MINUTE_S).cast("int").alias("minute_no")


def aggregate_minute_cells(reports: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate reports to one row per cell with `n_reports`, `spd_sum` and any `extra_aggs`."""
    return reports.groupBy(*SEGMENT_KEYS, minute_no()).agg(
        count("*").alias("n_reports"), F.sum("spd").alias("spd_sum"), *extra_aggs
    )


def mean_spd() -> Column:
    """Compute the mean speed from the `spd_sum` and `n_reports` columns."""
    return col("spd_sum") / col("n_reports")


def segment_minute_traffic(reports: DataFrame, trailing_minutes: int = 5) -> DataFrame:
    """Compute volume and speed per cell, plus the segment's mean speed over the preceding `trailing_minutes`."""

    def trailing_mean_speed(window: WindowSpec) -> dict[str, Column]:
        trailing_window = window.rangeBetween(-trailing_minutes, -1)
        return {
            "trailing_spd": F.sum("spd_sum").over(trailing_window)
            / F.sum("n_reports").over(trailing_window)
        }

    cells = aggregate_minute_cells(
        reports,
        count_distinct("vid").alias("n_vehicles"),
        count_if(is_stationary()).alias("n_stationary"),
    )
    return with_bounded_window_columns(
        cells,
        SEGMENT_KEYS,
        trailing_mean_speed,
        back=trailing_minutes,
        tick="minute_no",
    ).select(
        *CELL_KEYS,
        "n_reports",
        "n_vehicles",
        "n_stationary",
        mean_spd().alias("avg_spd"),
        "trailing_spd",
    )


def find_slow_windows(
    reports: DataFrame,
    window: SlidingWindow = TRAFFIC_WINDOW,
    jam_mph: int = JAM_MPH,
    min_reports: int = 4,
) -> DataFrame:
    """Return the windows in which a segment had at least `min_reports` reports and a mean speed below `jam_mph`.

    Requires a `CLOCK` column. Supports streaming DataFrames.
    """
    return (
        reports.groupBy(*SEGMENT_KEYS, time_window(window))
        .agg(
            count("*").alias("n_reports"),
            count_if(is_stationary()).alias("n_stationary"),
            F.sum("spd").alias("spd_sum"),
        )
        .where((col("n_reports") >= min_reports) & (mean_spd() < jam_mph))
        .select(
            *SEGMENT_KEYS,
            window_start(),
            "n_reports",
            "n_stationary",
            mean_spd().alias("avg_spd"),
        )
    )


def segment_travel_times(reports: DataFrame) -> DataFrame:
    """Compute the mean, median and 95th percentile of the time from entering a segment to the first report past it."""
    visits = merge_chains(
        linked_tracks(reports, look_ahead=True),
        col("seg") == col("prev_seg"),
        entered=(col("linked"), earliest),
        left_at=(when(col("next_linked"), col("next_time_s")), latest),
    )
    complete_visits = visits.where("entered AND left_at IS NOT NULL").select(
        *CARRIAGEWAY_KEYS,
        col("first_seg").alias("seg"),
        span("time1", "left_at").alias("travel_s"),
    )
    travel_stats = summarise_distribution(
        complete_visits, SEGMENT_KEYS, "travel_s", {"p50_s": 50, "p95_s": 95}
    )
    return travel_stats.withColumnsRenamed({"n": "n_visits", "mean": "avg_s"})


def segment_manoeuvres(
    reports: DataFrame, hard_brake_mph: int = HARD_BRAKE_MPH
) -> DataFrame:
    """Count hard braking, sudden stops and lane changes, grouped by the segment in which each link ends."""
    is_hard_brake = (span("prev_time_s", "time_s") <= REPORT_INTERVAL_S) & (
        span("spd", "prev_spd") >= hard_brake_mph
    )
    lane = col("lane")
    prev_lane = col("prev_lane")
    is_lane_change = (
        (lane != prev_lane) & lane.isin(*TRAVEL_LANES) & prev_lane.isin(*TRAVEL_LANES)
    )
    return (
        build_links(reports)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            count("*").alias("n_links"),
            count_if(is_hard_brake).alias("n_hard_brakes"),
            count_if(is_hard_brake & is_stationary()).alias("n_sudden_stops"),
            count_if(is_lane_change).alias("n_lane_changes"),
        )
    )


def speed_percentiles(
    reports: DataFrame, percentiles: Sequence[int] = (50, 85, 99)
) -> DataFrame:
    """Compute speed percentiles of moving traffic per segment.

    Speeds are small integers, so a histogram is exact as well as smaller and faster than a quantile sketch.
    """
    percentile_cols = {f"p{percentile}_spd": percentile for percentile in percentiles}
    speed_stats = summarise_distribution(
        reports.where(is_moving()), SEGMENT_KEYS, "spd", percentile_cols
    )
    return speed_stats.withColumnRenamed("n", "n_reports").drop("mean")


def find_congestion_regions(reports: DataFrame, jam_mph: int = JAM_MPH) -> DataFrame:
    """Return one row per traffic jam: a connected component of slow cells that are adjacent by segment or minute."""
    slow_cells = materialize(
        aggregate_minute_cells(reports).where(mean_spd() < jam_mph)
    ).withColumn("node", grid_node_id("minute_no", "seg"))
    return (
        with_component(slow_cells, _build_adjacency_edges(slow_cells), CARRIAGEWAY_KEYS)
        .groupBy(*CARRIAGEWAY_KEYS, "component")
        .agg(
            F.min("minute_no").alias("first_minute"),
            min_by("seg", "node").alias("first_seg"),
            F.max("minute_no").alias("last_minute"),
            F.min("seg").alias("min_seg"),
            F.max("seg").alias("max_seg"),
            count("*").alias("n_cells"),
            F.sum("n_reports").alias("n_reports"),
        )
        .drop("component")
    )


def _build_adjacency_edges(cells: DataFrame) -> DataFrame:
    """Build an edge for each pair of cells that share a side. Sides are keyed by their doubled midpoint coordinates."""
    sides = (
        struct(
            (as_long("minute_no") * 2 + dt).alias("side_t"),
            (as_long("seg") * 2 + dx).alias("side_x"),
        )
        for dt, dx in ((-1, 0), (1, 0), (0, -1), (0, 1))
    )
    return (
        cells.select(*CARRIAGEWAY_KEYS, "node", inline(array(*sides)))
        .groupBy(*CARRIAGEWAY_KEYS, "side_t", "side_x")
        .agg(F.min("node").alias("src"), F.max("node").alias("dst"))
        .where("src != dst")
        .withColumns(
            {
                "tile_t": bucket("side_t", 2 * _TILE_MINUTES),
                "tile_x": bucket("side_x", 2 * _TILE_SEGS),
            }
        )
    )
