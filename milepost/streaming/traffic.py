"""Compute fines and alerts from a stream of reports, using Spark's stateful operators in append mode.

Incomplete reports are ignored. A report is on time if it is at most `lateness_s` behind the maximum event time of
earlier batches; a result is emitted once no on-time report can change it. Run a live feed through
`milepost.streaming.intake.WatermarkedInput`, which writes late reports to a side output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    collect_list,
    collect_set,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    session_window,
    sort_array,
    struct,
    when,
    xxhash64,
)

from milepost.functions.arithmetic import span
from milepost.functions.event_time import CLOCK, time_window, window_start
from milepost.functions.road import is_complete, is_in_zone, is_stationary
from milepost.operators import accidents, segments, speeding, zones
from milepost.rules import (
    ACCIDENT_RULE,
    CONTROL_ZONE,
    EXIT_LANE,
    MAX_REPORT_GAP_S,
    SPEED_LIMIT_MPH,
    TRAFFIC_WINDOW,
    AccidentRule,
    SlidingWindow,
    Zone,
)
from milepost.schemas import CARRIAGEWAY_KEYS, PLACE_KEYS, REPORT_FIELDS
from milepost.streaming.feed import with_watermark

# Default allowed lateness, which covers nearly all delayed reports.
LATENESS_S = 1200

# Number of hash buckets per slide for storing the ids of moving vehicles. It cannot be changed for an existing stream.
VEHICLE_GROUPS = 256


def report_time() -> Column:
    """Return the event time of a complete report, or null for any other row."""
    return when(is_complete(), col("time_s"))


def _with_report_watermark(
    reports: DataFrame, condition: Column, lateness_s: int, window_length_s: int
) -> DataFrame:
    """Filter reports by `condition` and add a watermark that closes windows of `window_length_s` when the feed ends."""
    return with_watermark(
        reports,
        report_time(),
        condition,
        lateness_s=lateness_s,
        run_out_s=window_length_s + 1,
    )


def speed_fines(reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Emit a fine for every report above the speed limit, as soon as it arrives."""
    return speeding.speed_fines(reports.where(is_complete()), limit_mph).select(
        "report_id", *speeding.FINE_FIELDS
    )


def accident_alerts(
    reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Emit count-rule accident alerts, using two chained aggregations instead of per-vehicle state.

    The first reduces a vehicle's reports to one row per second. The second sorts those rows within sliding windows,
    each of which handles the streaks that start in its first slide. This bounds a state row to one entry per second
    of the window, even for an id shared by thousands of vehicles.
    """
    location = struct(*PLACE_KEYS)
    windows = (
        _with_report_watermark(
            reports, is_stationary(), lateness_s, rule.window.length_s
        )
        .groupBy("vid", "time_s", CLOCK)
        .agg(*accidents.place_range_aggregates(location, location))
        .groupBy("vid", time_window(rule.window))
        .agg(
            sort_array(
                collect_list(struct("time_s", "first_place", "last_place"))
            ).alias("seconds")
        )
    )
    streaks = windows.select("*", posexplode("seconds").alias("index", "oldest")).where(
        span(window_start(), "oldest.time_s") < rule.window.slide_s
    )
    streak_entries = [
        get("seconds", col("index") + offset) for offset in range(rule.n_reports)
    ]
    return accidents.count_rule_alerts(streaks, streak_entries, rule)


def accident_windows(
    reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Emit window-rule accident alerts from stationary reports, excluding windows in which the vehicle also moved.

    Only the few stationary vehicles have per-vehicle state. For moving vehicles only the id is stored, in one set per
    slide and hash bucket, since a state row per vehicle and window would amount to one row per report.
    """
    stationary_reports, moving_reports = (
        _with_report_watermark(
            reports, condition, lateness_s, rule.window.length_s
        ).select(*REPORT_FIELDS, CLOCK)
        for condition in (is_stationary(), ~is_stationary())
    )
    vehicle_group = pmod(xxhash64("vid"), lit(VEHICLE_GROUPS)).alias("vehicle_group")
    # Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle.
    distinct_reports = stationary_reports.groupBy(*stationary_reports.columns).count()
    candidate_alerts = accidents.window_rule_alerts(
        distinct_reports, rule, keep_window=True
    )
    moving_vehicles = (
        moving_reports.groupBy(
            vehicle_group, time_window(SlidingWindow(rule.interval_s, rule.interval_s))
        )
        .agg(collect_set("vid").alias("moved"))
        .withColumnRenamed("window", "slide")
        .select("vehicle_group", time_window(rule.window, on="slide"), "moved")
    )
    return (
        candidate_alerts.select(
            vehicle_group,
            "window",
            struct(*accidents.WINDOW_ALERT_FIELDS).alias("alert"),
        )
        .unionByName(moving_vehicles, allowMissingColumns=True)
        .groupBy("vehicle_group", "window")
        .agg(
            collect_list("alert").alias("alerts"),
            flatten(collect_list("moved")).alias("moved"),
        )
        .select("alerts", array_except("alerts.vid", "moved").alias("unmoved"))
        .select(inline("alerts"), "unmoved")
        .where(array_contains("unmoved", col("vid")))
        .drop("unmoved")
    )


def crossing_fines(
    reports: DataFrame, zone: Zone = CONTROL_ZONE, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Sessionize the reports in the zone into crossings, and emit a fine for each one over the average-speed limit."""
    return (
        _with_report_watermark(reports, is_in_zone(zone), lateness_s, MAX_REPORT_GAP_S)
        .groupBy(
            "vid",
            *CARRIAGEWAY_KEYS,
            session_window(CLOCK, f"{MAX_REPORT_GAP_S} seconds"),
        )
        .agg(*zones.sighting_aggregates(zone))
        .where(zones.is_fined(zone))
        .select("vid", *CARRIAGEWAY_KEYS, "time1", "time2", zones.elapsed_s())
    )


def slow_segments(
    reports: DataFrame,
    window: SlidingWindow = TRAFFIC_WINDOW,
    lateness_s: int = LATENESS_S,
) -> DataFrame:
    """Emit the sliding windows in which a segment was congested."""
    return segments.find_slow_windows(
        _with_report_watermark(reports, lit(True), lateness_s, window.length_s), window
    )


def silent_vehicles(
    reports: DataFrame, max_gap_s: int = MAX_REPORT_GAP_S, lateness_s: int = LATENESS_S
) -> DataFrame:
    """Emit a vehicle's last report before each gap longer than `max_gap_s`, unless it was sent from the exit ramp.

    Event time does not advance past the end of the feed, so vehicles still active at that point raise no alert.
    """
    return (
        with_watermark(
            reports, report_time(), lit(True), lateness_s=lateness_s, run_out_s=0
        )
        .groupBy("vid", session_window(CLOCK, f"{max_gap_s} seconds"))
        .agg(
            F.max(struct("time_s", "report_id", "lane", "spd", *PLACE_KEYS)).alias(
                "last"
            )
        )
        .where(col("last.lane") != EXIT_LANE)
        .select("vid", *(f"last.{name}" for name in ("time_s", "spd", *PLACE_KEYS)))
    )
