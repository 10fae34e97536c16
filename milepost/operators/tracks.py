"""Vehicle tracks (time-ordered reports) and their sessionization into trips.

A track is deduplicated to the last received report per vehicle and second. Two consecutive reports of a track are
*linked* if they are at most `MAX_REPORT_GAP_S` apart and share a highway and direction. A trip is a maximal
chain of linked reports.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from milepost.functions.arithmetic import bucket, interpolate, span, as_long
from milepost.plans.groups import get_latest_per_key
from milepost.plans.prefix import with_row_number
from milepost.plans.timeline import (
    BLOCK,
    Measure,
    earliest,
    latest,
    merge_runs,
    time_block,
    with_bounded_window_columns,
)
from milepost.rules import MAX_REPORT_GAP_S, REPORT_INTERVAL_S
from milepost.schemas import CARRIAGEWAY_KEYS, REPORT_FIELDS
from milepost.sources.workspace import materialize


def current_reports(reports: DataFrame) -> DataFrame:
    """Deduplicate reports by vehicle and timestamp, keeping the last one received."""
    return get_latest_per_key(reports, ["vid", "time_s"], "report_id")


def linked_tracks(
    reports: DataFrame, *, look_ahead: bool = False, untangled: bool = False
) -> DataFrame:
    """Return track reports with a `linked` flag and the previous report as `prev_*` (valid only when linked).

    `look_ahead` adds `next_linked` and `next_time_s` for the next report. Set `untangled` if no id is shared by
    multiple vehicles: reports then need no separate deduplication before windowing, which saves a shuffle.
    """

    def build_link_columns(window: WindowSpec) -> dict[str, Column]:
        def is_linked(offset: int) -> Column:
            condition = (
                F.abs(span(lag("time_s", offset).over(window), "time_s"))
                <= MAX_REPORT_GAP_S
            )
            for name in CARRIAGEWAY_KEYS:
                condition &= lag(name, offset).over(window) == col(name)
            return coalesce(condition, lit(False))

        columns = {
            f"prev_{name}": lag(name).over(window)
            for name in ("time_s", "spd", "lane", "seg", "pos")
        }
        columns["linked"] = is_linked(1)
        if look_ahead:
            columns |= {
                "next_linked": is_linked(-1),
                "next_time_s": lag("time_s", -1).over(window),
            }
        return columns

    reports = reports.select("report_id", *REPORT_FIELDS)
    ahead_s = MAX_REPORT_GAP_S if look_ahead else 0
    if untangled:
        return with_bounded_window_columns(
            reports,
            ["vid"],
            build_link_columns,
            back=MAX_REPORT_GAP_S,
            ahead=ahead_s,
            version="report_id",
        )
    return with_bounded_window_columns(
        current_reports(reports),
        ["vid"],
        build_link_columns,
        back=MAX_REPORT_GAP_S,
        ahead=ahead_s,
    )


def build_links(reports: DataFrame) -> DataFrame:
    """Return one row per link: the later report, with the earlier one as `prev_*`."""
    return linked_tracks(reports).where("linked")


def merge_chains(
    tracks: DataFrame, merge_condition: Column, **measures: Measure
) -> DataFrame:
    """Merge linked reports into chains while `merge_condition` holds, and aggregate their bounds and `measures`."""
    base_measures = {
        **{name: (col(name), F.min) for name in CARRIAGEWAY_KEYS},
        "first_seg": (col("seg"), earliest),
        "last_seg": (col("seg"), latest),
        "n_reports": (lit(1), F.sum),
    }
    return merge_runs(
        tracks, ["vid"], col("linked") & merge_condition, base_measures | measures
    )


def vehicle_trips(reports: DataFrame) -> DataFrame:
    """Return one row per trip, numbered chronologically per vehicle, with its bounds, mean speed and distance."""
    link_m = when(col("linked"), F.abs(span("prev_pos", "pos"))).otherwise(0)
    trips = merge_chains(
        linked_tracks(reports),
        lit(True),
        spd_sum=(col("spd"), F.sum),
        distance_m=(link_m, F.sum),
    )
    trips = materialize(trips).withColumn(BLOCK, time_block("time1"))
    return with_row_number(trips, ["vid"], ["time1"], "trip_no", part=BLOCK).select(
        "vid",
        "trip_no",
        *CARRIAGEWAY_KEYS,
        "time1",
        "time2",
        "first_seg",
        "last_seg",
        "n_reports",
        (col("spd_sum") / col("n_reports")).alias("avg_spd"),
        "distance_m",
    )


def origin_destination_counts(reports: DataFrame) -> DataFrame:
    """Count trips and distinct vehicles per origin and destination segment, excluding single-report trips."""
    return (
        merge_chains(linked_tracks(reports), lit(True))
        .where(col("n_reports") > 1)
        .groupBy(
            *CARRIAGEWAY_KEYS,
            col("first_seg").alias("origin_seg"),
            col("last_seg").alias("destination_seg"),
        )
        .agg(
            count("*").alias("n_trips"),
            count_distinct("vid").alias("n_vehicles"),
            avg(span("time1", "time2")).alias("avg_duration_s"),
        )
    )


def resample_tracks(
    reports: DataFrame, interval_s: int = REPORT_INTERVAL_S
) -> DataFrame:
    """Resample each vehicle's position and speed at multiples of `interval_s`, interpolating only within links."""
    exclusive_start_s = when(col("linked"), col("prev_time_s")).otherwise(
        as_long("time_s") - 1
    )
    first_tick = bucket(exclusive_start_s, interval_s) + 1
    last_tick = bucket("time_s", interval_s)
    sample_time = col("tick_no") * interval_s
    is_observed = sample_time == col("time_s")

    def resample_column(name: str) -> Column:
        interpolated = interpolate(
            sample_time, "prev_time_s", "time_s", f"prev_{name}", name
        )
        return (
            when(is_observed, col(name).cast("double"))
            .otherwise(interpolated)
            .alias(name)
        )

    return (
        linked_tracks(reports)
        .withColumn(
            "tick_no",
            explode(when(first_tick <= last_tick, sequence(first_tick, last_tick))),
        )
        .select(
            "vid",
            sample_time.cast("int").alias("tick_s"),
            *CARRIAGEWAY_KEYS,
            resample_column("pos"),
            resample_column("spd"),
            is_observed.alias("observed"),
        )
    )


def sample_vehicles(
    reports: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return all rows for a deterministic sample of vehicles. Hashing the id and seed avoids a shuffle."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"the fraction must be from 0 to 1, got {fraction}")
    n_buckets = 2**32
    hash_bucket = pmod(xxhash64(lit(seed), as_long("vid")), lit(n_buckets))
    return reports.where(
        col("vid").isNotNull() & (hash_bucket < round(fraction * n_buckets))
    )
