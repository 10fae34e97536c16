"""Queries that fit ML models to the reports. Supervised models train on the first day and score all later days."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.models import (
    crashes,
    driving_styles,
    speed_forecast,
    unusual_trips,
    zone_time,
)
from milepost.operators.segments import CELL_KEYS
from milepost.rules import DAY_S, MINUTE_S
from milepost.schemas import CARRIAGEWAY_KEYS
from milepost.sources.tables import read_complete_reports, read_table
from milepost.sources.workspace import materialize, work_folder

TRAINING_CUTOFF_S = DAY_S


def accident_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted crash probability and the operator-assigned label for each labelled stop."""
    reports = read_complete_reports(spark, data_dir)
    labelled_reports = crashes.label_reports(
        reports, read_table(spark, data_dir, "stop_labels")
    )
    examples = materialize(crashes.with_stop_features(labelled_reports, reports))
    is_training = col("time_s") < TRAINING_CUTOFF_S
    model = crashes.train_crash_model(
        examples.where(is_training), work_folder(spark, "crash-model")
    )
    return crashes.score_stops(model, examples.where(~is_training)).select(
        "report_id", "vid", "is_accident", "score"
    )


def zone_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual duration of each control zone crossing."""
    examples = materialize(
        zone_time.build_crossing_examples(read_complete_reports(spark, data_dir))
    )
    is_training = col("time2") < TRAINING_CUTOFF_S
    model = zone_time.train_zone_time_model(
        examples.where(is_training), work_folder(spark, "zone-time-model")
    )
    predictions = zone_time.predict_crossing_times(model, examples.where(~is_training))
    return predictions.select(
        "vid", *CARRIAGEWAY_KEYS, "time1", "elapsed_s", "predicted_s"
    )


def segment_speed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual speed for each segment and minute."""
    examples = materialize(
        speed_forecast.build_forecast_examples(read_complete_reports(spark, data_dir))
    )
    is_training = col("minute_no") < TRAINING_CUTOFF_S // MINUTE_S
    model = speed_forecast.train_speed_forecast(
        examples.where(is_training), work_folder(spark, "speed-forecast")
    )
    predictions = speed_forecast.predict_speeds(model, examples.where(~is_training))
    return predictions.select(*CELL_KEYS, "previous_spd", "avg_spd", "predicted_spd")


def driving_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vehicles into four driving styles."""
    return driving_styles.cluster_driving_styles(read_complete_reports(spark, data_dir))


def unusual_trip_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each trip against the baseline driving profile of the segments it passes through."""
    features = materialize(
        unusual_trips.build_binned_features(read_complete_reports(spark, data_dir))
    )
    profile = unusual_trips.fit_segment_profile(
        features, work_folder(spark, "driving-profile")
    )
    return unusual_trips.score_trips(features, profile)
