"""Average-speed enforcement between the two ends of a control zone.

A vehicle's reports in a zone are grouped in two ways. A *sighting* aggregates all of them, regardless of highway,
direction or trip. A *crossing* is one session of reports with the same highway and direction and gaps of at most
`MAX_REPORT_GAP_S`. Both have the columns `time1`, `time2`, `low_seg` and `high_seg`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    expr,
    lit,
    sequence,
    sort_array,
    struct,
    try_divide,
    when,
)

from milepost.functions.arithmetic import (
    bucket,
    buckets_between,
    clamp,
    interpolate,
    span,
)
from milepost.functions.road import is_in_zone
from milepost.operators.tracks import build_links
from milepost.plans.joins import broadcast_if_small
from milepost.plans.prefix import with_preceding_max
from milepost.plans.timeline import BLOCK, slotted_sessions
from milepost.rules import (
    CONTROL_ZONE,
    FIRST_SEG,
    HOUR_S,
    LAST_SEG,
    MAX_REPORT_GAP_S,
    METRES_PER_MILE,
    REPORT_INTERVAL_S,
    Zone,
)
from milepost.schemas import CARRIAGEWAY_KEYS
from milepost.sources.workspace import materialize


def filter_zone_reports(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return the reports inside the zone. Supports streaming DataFrames."""
    return reports.where(is_in_zone(zone))


def sighting_aggregates(zone: Zone) -> list[Column]:
    """Return min and max aggregates for time and segment, ignoring reports outside the zone."""
    time_s, seg = (when(is_in_zone(zone), col(name)) for name in ("time_s", "seg"))
    return [
        F.min(time_s).alias("time1"),
        F.max(time_s).alias("time2"),
        F.min(seg).alias("low_seg"),
        F.max(seg).alias("high_seg"),
    ]


def elapsed_s(prefix: str = "") -> Column:
    return span(f"{prefix}time1", f"{prefix}time2").alias("elapsed_s")


def reached_both_ends(zone: Zone, prefix: str = "") -> Column:
    return col(f"{prefix}low_seg").eqNullSafe(zone.first_seg) & col(
        f"{prefix}high_seg"
    ).eqNullSafe(zone.last_seg)


def is_fined(zone: Zone, prefix: str = "") -> Column:
    """Check the nominal rule: seen at both ends in less time than the full zone takes at the speed limit.

    The result is never null. `prefix` is prepended to the four input column names.
    """
    return reached_both_ends(zone, prefix) & (elapsed_s(prefix) < zone.min_legal_s)


def _is_fined_as_measured(zone: Zone) -> Column:
    exceeds_limit = col("distance_m") * HOUR_S > col("elapsed_s") * (
        zone.limit_mph * METRES_PER_MILE
    )
    return reached_both_ends(zone) & exceeds_limit


def sightings(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return one row per vehicle seen in the zone, with its observed duration and distance."""
    return (
        filter_zone_reports(reports, zone)
        .groupBy("vid")
        .agg(
            count("*").alias("n_reports"),
            *sighting_aggregates(zone),
            span(F.min("pos"), F.max("pos")).alias("distance_m"),
        )
        .select("*", elapsed_s())
    )


def find_zone_crossers(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return vehicles seen at both ends, in either order, with the earliest time at each as `first_at_<segment>`."""
    end_segs = (zone.first_seg, zone.last_seg)
    first_times = (
        F.min(when(col("seg") == seg, col("time_s"))).alias(f"first_at_{seg}")
        for seg in end_segs
    )
    return (
        reports.where(col("seg").isin(*end_segs))
        .groupBy("vid")
        .agg(*first_times)
        .dropna()
    )


def average_speed_fines(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return the vehicles whose sighting violates the nominal rule."""
    return (
        sightings(reports, zone)
        .where(is_fined(zone))
        .select("vid", "time1", "time2", "elapsed_s")
    )


def measured_speed_fines(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Compute fines from the observed distance.

    Reports fall inside the zone rather than on its boundaries, so the nominal rule overstates speed. Using the
    observed distance avoids this bias.
    """
    avg_mph = try_divide(col("distance_m") * HOUR_S, col("elapsed_s") * METRES_PER_MILE)
    return (
        sightings(reports, zone)
        .where(_is_fined_as_measured(zone))
        .select(
            "vid", "time1", "time2", "elapsed_s", "distance_m", avg_mph.alias("avg_mph")
        )
    )


def disputed_fines(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return vehicles fined by exactly one of the nominal and measured rules, with that rule in `fined_by`."""
    fined_by = when(is_fined(zone), "nominal").otherwise("measured")
    return (
        sightings(reports, zone)
        .where(is_fined(zone) != _is_fined_as_measured(zone))
        .select("vid", "elapsed_s", "distance_m", fined_by.alias("fined_by"))
    )


def fine_evidence(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return each nominal fine with its sorted, deduplicated supporting reports in `trail`.

    Reports are collected only for fined vehicles, whose reports span a few minutes. The join key includes a time
    bucket, which spreads the reports of a shared vehicle id across tasks to avoid skew.
    """
    trail_cols = ("time_s", "seg", "pos", "spd")
    fines = average_speed_fines(reports, zone).withColumn(
        "slot", explode(buckets_between("time1", "time2", REPORT_INTERVAL_S))
    )
    return (
        filter_zone_reports(reports, zone)
        .select("vid", bucket("time_s", REPORT_INTERVAL_S).alias("slot"), *trail_cols)
        .distinct()
        .join(fines, ["vid", "slot"])
        .groupBy("vid", "elapsed_s")
        .agg(sort_array(collect_set(struct(*trail_cols))).alias("trail"))
    )


def _sessionize_crossings(zone_reports: DataFrame, *zone_keys: str) -> DataFrame:
    seg_bounds = {"low_seg": (col("seg"), F.min), "high_seg": (col("seg"), F.max)}
    return slotted_sessions(
        zone_reports,
        [*zone_keys, "vid", *CARRIAGEWAY_KEYS],
        MAX_REPORT_GAP_S,
        seg_bounds,
    )


def find_full_crossings(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return the crossings that reach both ends of the zone, with their elapsed time."""
    return (
        _sessionize_crossings(filter_zone_reports(reports, zone))
        .where(reached_both_ends(zone))
        .select("vid", *CARRIAGEWAY_KEYS, "time1", "time2", elapsed_s())
    )


def crossing_fines(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Apply the nominal rule to each crossing separately, so a returning vehicle can be fined again."""
    return find_full_crossings(reports, zone).where(col("elapsed_s") < zone.min_legal_s)


def multi_zone_fines(reports: DataFrame, control_zones: DataFrame) -> DataFrame:
    """Compute per-crossing fines for a table of zones, each applying to every highway in one or both directions.

    Zones with missing values or reversed bounds are skipped. The rest are exploded to one row per segment, which
    turns the range join into an equi-join. Segments beyond the road are clamped to one join key at each end.
    """

    def to_join_key(seg_col: str) -> Column:
        return clamp(seg_col, FIRST_SEG - 1, LAST_SEG + 1)

    zones_by_seg = (
        control_zones.where("first_seg < last_seg AND limit_mph > 0")
        .withColumnRenamed("dir", "zone_dir")
        .withColumn(
            "entry",
            explode(sequence(to_join_key("first_seg"), to_join_key("last_seg"))),
        )
    )
    zone_reports = (
        reports.withColumn("entry", to_join_key("seg"))
        .join(broadcast_if_small(zones_by_seg), "entry")
        .where(
            "seg BETWEEN first_seg AND last_seg AND (zone_dir IS NULL OR zone_dir = dir)"
        )
    )
    return (
        _sessionize_crossings(
            zone_reports, "zone_id", "first_seg", "last_seg", "limit_mph"
        )
        .withColumn(
            "min_legal_s",
            (span("first_seg", "last_seg") + 1) * HOUR_S / col("limit_mph"),
        )
        .where(
            expr("low_seg = first_seg AND high_seg = last_seg")
            & (elapsed_s() < col("min_legal_s"))
        )
        .select("zone_id", "vid", *CARRIAGEWAY_KEYS, "time1", "time2", "min_legal_s")
    )


def _interpolate_boundary_passages(reports: DataFrame, zone: Zone) -> DataFrame:
    """Return one row for each zone boundary that a link crosses, with the interpolated passage time."""
    boundary = col("edge")
    is_entry = (boundary == zone.start_m) == (col("pos") > col("prev_pos"))
    return (
        build_links(reports)
        .withColumn("edge", explode(lit([zone.start_m, zone.end_m])))
        .where((col("prev_pos") < boundary) != (col("pos") < boundary))
        .select(
            "vid",
            BLOCK,
            "prev_time_s",
            (~is_entry).alias("is_exit"),
            "edge",
            *CARRIAGEWAY_KEYS,
            interpolate(boundary, "prev_pos", "pos", "prev_time_s", "time_s").alias(
                "passed_s"
            ),
        )
    )


def interpolated_zone_speeds(
    reports: DataFrame, zone: Zone = CONTROL_ZONE
) -> DataFrame:
    """Compute the average speed between the zone boundaries for each entry directly followed by its exit."""
    # Sort the entry before the exit when a single link spans the whole zone.
    order_by = ["prev_time_s", "is_exit"]
    passage = struct(*order_by, "edge", *CARRIAGEWAY_KEYS, "passed_s")
    passages = materialize(_interpolate_boundary_passages(reports, zone))
    return (
        with_preceding_max(passages, ["vid"], order_by, {"entry": passage}, part=BLOCK)
        .where(
            "is_exit AND NOT entry.is_exit AND entry.edge != edge AND entry.xway = xway AND entry.dir = dir"
        )
        .selectExpr(
            "vid",
            "entry.prev_time_s AS time1",
            "entry.passed_s AS entry_s",
            "passed_s AS exit_s",
        )
        .withColumn(
            "avg_mph",
            try_divide(lit(HOUR_S * zone.miles), col("exit_s") - col("entry_s")),
        )
    )
