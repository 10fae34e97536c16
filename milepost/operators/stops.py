"""Stop and accident detection, collision pairs, hotspot ranking and incident clustering.

A stop is a session of stationary reports from one vehicle at one location, with gaps of at most one reporting
interval. It is an accident if it meets the minimum duration of the accident rule.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    rank,
    struct,
    when,
)

from milepost.functions.arithmetic import bucket, buckets_between, span
from milepost.operators.accidents import filter_stationary_reports
from milepost.plans.components import grid_node_id, with_component
from milepost.plans.joins import salted_join
from milepost.plans.timeline import sessions
from milepost.rules import ACCIDENT_RULE, AccidentRule
from milepost.schemas import CARRIAGEWAY_KEYS, PLACE_KEYS, SEGMENT_KEYS
from milepost.sources.workspace import materialize

STOP_FIELDS = ("vid", *PLACE_KEYS, "time1", "time2")

# Accidents that overlap in time and are at most this far apart belong to one incident.
INCIDENT_RANGE_M = 500

# Tile dimensions for the incident graph, which has at most three edges per second and position bucket.
_TILE_S = 16_384
_TILE_POSITION_BUCKETS = 64


def vehicle_stops(reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE) -> DataFrame:
    """Return one row per stop, with its distinct timestamp count and an accident flag."""
    keys = ["vid", *PLACE_KEYS]
    stationary_times = (
        filter_stationary_reports(reports).select(*keys, "time_s").distinct()
    )
    stops = sessions(
        stationary_times, keys, rule.interval_s, {"n_times": (lit(1), F.sum)}
    )
    return stops.withColumn("is_accident", span("time1", "time2") >= rule.span_s)


def find_accidents(reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE) -> DataFrame:
    """Return the stops that are accidents, materialized because each downstream analysis reads them repeatedly."""
    return materialize(
        vehicle_stops(reports, rule).where("is_accident").select(*STOP_FIELDS)
    )


def find_collision_pairs(
    accidents: DataFrame, bucket_s: int = ACCIDENT_RULE.span_s
) -> DataFrame:
    """Return pairs of vehicles whose accidents share a location and overlap in time.

    A pair is matched only in the time bucket where its later accident starts, which avoids duplicates. A bucket
    is no longer than an accident, which keeps the number of comparisons proportional to the output size.
    """
    accident_starts = accidents.select("*", bucket("time1", bucket_s).alias("slot"))
    active_accidents = accidents.select(
        *PLACE_KEYS,
        explode(buckets_between("time1", "time2", bucket_s)).alias("slot"),
        *(col(name).alias(f"other_{name}") for name in ("vid", "time1", "time2")),
    )
    return (
        salted_join(accident_starts, active_accidents, [*PLACE_KEYS, "slot"])
        .where("other_time1 < time1 OR (other_time1 = time1 AND other_vid < vid)")
        .where("time1 <= other_time2")
        .select(
            least("vid", "other_vid").alias("vid_a"),
            greatest("vid", "other_vid").alias("vid_b"),
            *PLACE_KEYS,
            col("time1").alias("overlap_start"),
            least("time2", "other_time2").alias("overlap_end"),
        )
    )


def rank_accident_hotspots(accidents: DataFrame, reports: DataFrame) -> DataFrame:
    """Rank segments with accidents by accident count within each highway, and add the rate per 1,000 vehicles."""
    hotspots = accidents.groupBy(*SEGMENT_KEYS).agg(
        count("*").alias("n_accidents"),
        F.sum(span("time1", "time2")).alias("stopped_s"),
    )
    traffic = reports.groupBy(*SEGMENT_KEYS).agg(
        count_distinct("vid").alias("n_vehicles")
    )
    return hotspots.join(traffic, list(SEGMENT_KEYS)).withColumns(
        {
            "per_1000_vehicles": col("n_accidents") * 1000 / col("n_vehicles"),
            "hotspot_rank": rank().over(
                Window.partitionBy("xway").orderBy(desc("n_accidents"))
            ),
        }
    )


def cluster_incidents(
    accidents: DataFrame, range_m: int = INCIDENT_RANGE_M
) -> DataFrame:
    """Return one row per incident: a connected component of accidents that overlap in time within `range_m`.

    Positions are bucketed so that all accidents in a bucket are within range of each other. Accidents that start
    in the same bucket and second can therefore share a graph node, which avoids comparing them pairwise.
    """
    accident_nodes = accidents.withColumn(
        "stretch", bucket("pos", range_m + 1)
    ).withColumn("node", grid_node_id("time1", "stretch"))
    return (
        with_component(
            accident_nodes,
            _build_overlap_edges(accident_nodes, range_m),
            CARRIAGEWAY_KEYS,
        )
        .groupBy(*CARRIAGEWAY_KEYS, "component")
        .agg(
            F.min("time1").alias("start_s"),
            min_by("pos", grid_node_id("time1", "pos")).alias("first_pos"),
            F.max("time2").alias("end_s"),
            F.min("pos").alias("min_pos"),
            F.max("pos").alias("max_pos"),
            count("*").alias("n_accidents"),
            count_distinct("vid").alias("n_vehicles"),
        )
        .drop("component")
    )


def _build_overlap_edges(accident_nodes: DataFrame, range_m: int) -> DataFrame:
    """Build a sparse edge list that connects all accidents that overlap in time within `range_m`.

    Two accidents overlap if and only if both are active when the later one starts. At each start time, adjacent
    position buckets are connected if the closest accidents on either side of their boundary are within range.
    Within a bucket, it is enough to connect the newest accident to the oldest one that is still active.
    """
    bucket_s = ACCIDENT_RULE.span_s
    keys = [*CARRIAGEWAY_KEYS, "border"]
    nodes = (
        accident_nodes.groupBy(*CARRIAGEWAY_KEYS, "stretch", "node", "time1", "time2")
        .agg(F.min("pos").alias("low_pos"), F.max("pos").alias("high_pos"))
        .withColumn("border", explode(array("stretch", col("stretch") + 1)))
    )
    starts = nodes.select(
        *keys, col("time1").alias("moment"), bucket("time1", bucket_s).alias("slot")
    ).distinct()
    is_above = col("stretch") == col("border")
    pos_above = when(is_above, col("low_pos"))
    pos_below = when(~is_above, col("high_pos"))
    node_above = when(is_above, col("node"))
    cross_edge = struct(
        max_by("node", pos_below).alias("src"), min_by("node", pos_above).alias("dst")
    )
    local_edge = struct(F.max(node_above).alias("src"), F.min(node_above).alias("dst"))
    active_nodes = nodes.withColumn(
        "slot", explode(buckets_between("time1", "time2", bucket_s))
    )
    return (
        salted_join(active_nodes, starts, [*keys, "slot"])
        .where("moment BETWEEN time1 AND time2")
        .groupBy(*keys, "moment")
        .agg(
            array(
                local_edge,
                when(span(F.max(pos_below), F.min(pos_above)) <= range_m, cross_edge),
            ).alias("edges")
        )
        .select(
            *CARRIAGEWAY_KEYS,
            bucket("moment", _TILE_S).alias("tile_t"),
            bucket("border", _TILE_POSITION_BUCKETS).alias("tile_x"),
            inline("edges"),
        )
        .where("src != dst")
    )
