"""Speed fines, and speeding statistics by vehicle and location."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    inline,
    lit,
    nvl2,
    struct,
    when,
)

from milepost.functions.road import is_speeding
from milepost.operators import zones
from milepost.operators.accidents import accident_alerts
from milepost.operators.tracks import merge_chains, linked_tracks
from milepost.plans.groups import rollup_level, get_top_k_per_key
from milepost.rules import CONTROL_ZONE, SPEED_LIMIT_MPH, Zone
from milepost.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS

# Fields of a fine notice, in output order.
FINE_FIELDS = ("time_s", "vid", "xway", "seg", "dir", "spd")

WHAT_IF_LIMITS_MPH = range(50, 121, 5)


def speed_fines(reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Return every report above the limit. Fines are per report, not per vehicle. Supports streaming DataFrames."""
    return reports.where(is_speeding(limit_mph))


def fine_lines(fines: DataFrame) -> DataFrame:
    """Format each fine as `time, vehicle, highway, segment, direction, speed`."""
    return fines.select(concat_ws(", ", *FINE_FIELDS).alias("fine_line"))


def speeding_episodes(
    reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Return one row per speeding episode: a maximal chain of linked reports above the limit."""
    speeding_reports = speed_fines(linked_tracks(reports), limit_mph)
    episodes = merge_chains(
        speeding_reports,
        is_speeding(limit_mph, "prev_spd"),
        top_spd=(col("spd"), F.max),
    )
    return episodes.select(
        "vid",
        *CARRIAGEWAY_KEYS,
        "time1",
        "time2",
        "first_seg",
        "last_seg",
        "n_reports",
        "top_spd",
    )


def top_speeders(
    reports: DataFrame, k: int = 10, limit_mph: int = SPEED_LIMIT_MPH
) -> DataFrame:
    """Return the top `k` vehicles per highway, ranked by their number of distinct speeding timestamps."""
    offenders = (
        speed_fines(reports, limit_mph)
        .groupBy("xway", "vid")
        .agg(
            count_distinct("time_s").alias("n_offences"), F.max("spd").alias("top_spd")
        )
    )
    ranked = get_top_k_per_key(
        offenders, ["xway"], [desc("n_offences"), desc("top_spd"), "vid"], k
    )
    return ranked.select("xway", "rank_no", "vid", "n_offences", "top_spd")


def speeding_rollup(reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH) -> DataFrame:
    """Count reports, fines and fined vehicles by segment, with subtotals by direction, highway and network.

    Non-speeding reports are pre-aggregated to one row per segment before the rollup expands each row to four levels.
    """
    fined_vid = when(is_speeding(limit_mph), col("vid")).alias("fined_vid")
    return (
        reports.groupBy(*SEGMENT_KEYS, fined_vid)
        .count()
        .rollup(*SEGMENT_KEYS)
        .agg(
            rollup_level("segment", "direction", "highway", "network"),
            F.sum("count").alias("n_reports"),
            F.sum(nvl2("fined_vid", "count", lit(0))).alias("n_fines"),
            count_distinct("fined_vid").alias("n_fined_vehicles"),
        )
        .select("level", *SEGMENT_KEYS, "n_reports", "n_fines", "n_fined_vehicles")
        .withColumn("fine_share", col("n_fines") / col("n_reports"))
    )


def speed_limit_what_if(
    reports: DataFrame,
    limits_mph: Sequence[int] = WHAT_IF_LIMITS_MPH,
    zone: Zone = CONTROL_ZONE,
) -> DataFrame:
    """Count the speed and average-speed fines that each limit would have produced, in one pass over the reports."""
    vehicle_stats = reports.groupBy("vid").agg(
        *zones.sighting_aggregates(zone),
        *(count_if(is_speeding(limit)).alias(f"above_{limit}") for limit in limits_mph),
    )
    outcomes = [
        struct(
            lit(limit).alias("limit_mph"),
            coalesce(F.sum(f"above_{limit}"), lit(0)).alias("n_speed_fines"),
            count_if(col(f"above_{limit}") > 0).alias("n_speeders"),
            count_if(zones.is_fined(replace(zone, limit_mph=limit))).alias(
                "n_average_speed_fines"
            ),
        )
        for limit in limits_mph
    ]
    return vehicle_stats.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def vehicle_offence_summary(
    reports: DataFrame, limit_mph: int = SPEED_LIMIT_MPH, zone: Zone = CONTROL_ZONE
) -> DataFrame:
    """Return one row per vehicle with its speed fine count, average-speed fine flag and accident alert count."""
    vehicle_stats = reports.groupBy("vid").agg(
        count("*").alias("n_reports"),
        count_if(is_speeding(limit_mph)).alias("n_speed_fines"),
        F.max("spd").alias("top_spd"),
        *zones.sighting_aggregates(zone),
    )
    alert_counts = accident_alerts(reports).groupBy("vid").count()
    return vehicle_stats.join(alert_counts.hint("shuffle_hash"), "vid", "left").select(
        "vid",
        "n_reports",
        "n_speed_fines",
        "top_spd",
        zones.is_fined(zone).alias("average_speed_fine"),
        coalesce("count", lit(0)).alias("n_accident_alerts"),
    )
