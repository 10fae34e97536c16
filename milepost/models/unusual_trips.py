"""Detect trips that are anomalous relative to the traffic in the segments they pass through.

The baseline is a histogram per segment and feature. This needs no labels, handles segments that alternate between
free flow and congestion, and is robust to error codes. A report's *excess surprisal* is the surprisal of its bin
minus the histogram's entropy, in bits, so normal driving averages zero on any road.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    log2,
    map_from_entries,
    sqrt,
    struct,
    when,
)

from milepost.functions.arithmetic import bucket, clamp, span
from milepost.functions.road import heading, metres_per_second
from milepost.operators.shared_ids import key_by_track, split_shared_tracks
from milepost.operators.tracks import merge_chains, linked_tracks
from milepost.plans.joins import skew_safe_join
from milepost.plans.timeline import BLOCK
from milepost.rules import ENTRY_LANE, EXIT_LANE
from milepost.schemas import CARRIAGEWAY_KEYS, SEGMENT_KEYS
from milepost.sources.files import write_files

FEATURES = ("speed", "acceleration", "position", "lane")

PROFILE_SCHEMA = "xway bigint, dir int, seg int, " + ", ".join(
    f"{name}_bits map<int, double>" for name in FEATURES
)

# Excess surprisal assigned to a bin that is missing from a segment's profile.
UNSEEN_SURPRISAL_BITS = 16.0


def build_binned_features(reports: DataFrame) -> DataFrame:
    """Bin the features of each physical vehicle's reports. Lag-based features are null for a trip's first report.

    Shared ids are split into tracks first, so `vid` is a struct of the id and the `track_id`.
    """
    expected_m = metres_per_second("spd") * span("prev_time_s", "time_s")
    position_error_m = F.abs(span("prev_pos", "pos") * heading() - expected_m)
    bins = {
        "speed": clamp(bucket("spd", 10), -1, 16),
        "acceleration": when(
            col("linked"), clamp(F.round(span("prev_spd", "spd") / 15), -6, 6)
        ),
        "position": when(
            col("linked"), clamp(floor(log2(1 + position_error_m / 100)), 0, 8)
        ),
        "lane": clamp("lane", ENTRY_LANE - 1, EXIT_LANE + 1),
    }
    return linked_tracks(
        key_by_track(split_shared_tracks(reports)), untangled=True
    ).select(
        "vid",
        BLOCK,
        "time_s",
        "linked",
        *SEGMENT_KEYS,
        *(bins[name].cast("int").alias(name) for name in FEATURES),
    )


def fit_segment_profile(binned_reports: DataFrame, profile_path: str) -> DataFrame:
    """Save and return one row per segment that maps each feature's bins to their excess surprisal."""
    histogram_window = Window.partitionBy(*SEGMENT_KEYS, "aspect")
    probability = col("count") / F.sum("count").over(histogram_window)
    entropy = F.sum(-col("share") * log2("share")).over(histogram_window)
    entries = {
        name: when(col("aspect") == name, struct("bin", "bits")) for name in FEATURES
    }
    profile = (
        binned_reports.unpivot(list(SEGMENT_KEYS), list(FEATURES), "aspect", "bin")
        .where("bin IS NOT NULL")
        .groupBy(*SEGMENT_KEYS, "aspect", "bin")
        .count()
        .repartition(*SEGMENT_KEYS)
        .withColumn("share", probability)
        .withColumn("bits", -log2("share") - entropy)
        .groupBy(*SEGMENT_KEYS)
        .agg(
            *(
                map_from_entries(collect_list(entry)).alias(f"{name}_bits")
                for name, entry in entries.items()
            )
        )
    )
    write_files(profile, profile_path, "parquet")
    return binned_reports.sparkSession.read.schema(PROFILE_SCHEMA).parquet(profile_path)


def score_trips(binned_reports: DataFrame, profile: DataFrame) -> DataFrame:
    """Return one row per trip with an anomaly score per feature, their sum `score` and the top feature `main_aspect`.

    Each score is the trip's total excess surprisal divided by the square root of its report count. It stays near zero
    for a normal trip of any length, and increases with either one extreme outlier or a sustained deviation. Segments
    missing from the profile contribute zero.
    """

    def lookup_surprisal(feature: str) -> Column:
        bits_by_bin = col(f"{feature}_bits")
        observed_bin = col(feature)
        is_scorable = bits_by_bin.isNotNull() & observed_bin.isNotNull()
        return when(
            is_scorable, coalesce(bits_by_bin[observed_bin], lit(UNSEEN_SURPRISAL_BITS))
        ).otherwise(0.0)

    reports_with_profile = skew_safe_join(
        binned_reports, profile, SEGMENT_KEYS, spread_by=["vid"]
    )
    trips = merge_chains(
        reports_with_profile,
        lit(True),
        **{name: (lookup_surprisal(name), F.sum) for name in FEATURES},
    )
    scores = {name: col(name) / sqrt("n_reports") for name in FEATURES}
    top_feature = greatest(
        *(
            struct(scores[name].alias("score"), lit(name).alias("aspect"))
            for name in FEATURES
        )
    )
    return trips.select(
        "vid.*",
        *CARRIAGEWAY_KEYS,
        "time1",
        "time2",
        "n_reports",
        sum(scores.values()).alias("score"),
        top_feature["aspect"].alias("main_aspect"),
        *(score.alias(f"{name}_score") for name, score in scores.items()),
    )
