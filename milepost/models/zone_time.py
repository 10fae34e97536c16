"""Predict a vehicle's travel time through the control zone at the time of entry."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expm1,
    log,
    log1p,
    sequence,
    when,
)

from milepost.functions.arithmetic import bucket, clamp
from milepost.functions.road import heading, is_in_zone, is_stationary
from milepost.models.training import fit_and_save, with_estimate
from milepost.operators.zones import find_full_crossings, filter_zone_reports
from milepost.rules import (
    CONTROL_ZONE,
    CREEP_MPH,
    DAY_S,
    FREE_FLOW_MPH,
    JAM_MPH,
    MAX_PLAUSIBLE_MPH,
    METRES_PER_MILE,
    REPORT_INTERVAL_S,
    Zone,
)
from milepost.schemas import CARRIAGEWAY_KEYS

# Lookback window for the zone's traffic features, in complete reporting intervals before entry.
RECENT_SLOTS = 4

# Reports within this many segments of the zone are used to detect ids shared by several vehicles.
APPROACH_SEGS = 5

FEATURES = (
    "log_entry_spd",
    "log_free_spd",
    "miles_behind",
    "log_pace",
    "jammed_share",
    "standing_share",
    "log_crowd",
)


def build_crossing_examples(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Return every full crossing with point-in-time `FEATURES`, which use no data later than its first report."""
    vehicle_keys = ["vid", *CARRIAGEWAY_KEYS]
    spd = clamp("spd", CREEP_MPH, MAX_PLAUSIBLE_MPH)
    entrance_m = when(heading() > 0, zone.start_m).otherwise(zone.end_m)
    miles_into_zone = clamp(
        (col("pos").cast("double") - entrance_m) * heading() / METRES_PER_MILE, 0, 1
    )
    zone_reports = filter_zone_reports(reports, zone)
    entry_features = zone_reports.groupBy(
        *vehicle_keys, col("time_s").alias("time1")
    ).agg(
        log(avg(spd)).alias("log_entry_spd"),
        log(avg(when(spd > JAM_MPH, spd).otherwise(FREE_FLOW_MPH))).alias(
            "log_free_spd"
        ),
        F.min(miles_into_zone).alias("miles_behind"),
    )
    traffic_features = (
        zone_reports.withColumn("slot", _future_time_slots())
        .groupBy(*CARRIAGEWAY_KEYS, "slot")
        .agg(
            log(FREE_FLOW_MPH / avg(spd)).alias("log_pace"),
            avg((spd < JAM_MPH).cast("int")).alias("jammed_share"),
            avg(is_stationary().cast("int")).alias("standing_share"),
        )
    )
    approach_zone = Zone(zone.first_seg - APPROACH_SEGS, zone.last_seg + APPROACH_SEGS)
    shared_id_features = (
        reports.where(is_in_zone(approach_zone))
        .withColumn("slot", _future_time_slots())
        .groupBy(*vehicle_keys, "slot")
        .agg(log(count("*") / (RECENT_SLOTS + 1)).alias("log_crowd"))
        .where("log_crowd > 0")
    )
    return (
        find_full_crossings(reports, zone)
        .join(entry_features, [*vehicle_keys, "time1"])
        .withColumn("slot", bucket("time1", REPORT_INTERVAL_S))
        .join(shared_id_features, [*vehicle_keys, "slot"], "left")
        .join(traffic_features, [*CARRIAGEWAY_KEYS, "slot"], "left")
        .fillna(0.0, FEATURES)
        .select(*vehicle_keys, "time1", "time2", "elapsed_s", *FEATURES)
    )


def _future_time_slots() -> Column:
    """Explode a report into the time slots whose lookback window includes it."""
    slot = bucket("time_s", REPORT_INTERVAL_S)
    return explode(sequence(slot + 1, slot + RECENT_SLOTS))


def train_zone_time_model(
    examples: DataFrame, model_path: str, zone: Zone = CONTROL_ZONE
) -> PipelineModel:
    """Fit and save a linear regression of log travel time, which targets the median and is robust to rare long jams."""
    labelled = examples.withColumn("label", log1p("elapsed_s"))
    estimator = LinearRegression(solver="normal", regParam=0.001)
    return fit_and_save(
        labelled,
        FEATURES,
        estimator,
        model_path,
        untrained=math.log1p(zone.min_legal_s),
    )


def predict_crossing_times(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `predicted_s`, the predicted crossing time in seconds."""
    predicted_s = clamp(expm1("estimate"), 0, DAY_S)
    return (
        with_estimate(model, examples)
        .withColumn("predicted_s", predicted_s)
        .drop("estimate")
    )
