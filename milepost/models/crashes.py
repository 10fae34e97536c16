"""Classify whether a stop is a real crash, using the operators' verdicts as labels.

A crash typically starts in flowing traffic, blocks a travel lane, lasts a long time and involves a second vehicle at
the same location. Queues and breakdowns each lack some of these signals.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, count_if, explode, log1p

from milepost.functions.arithmetic import bucket, buckets_between, clamp, as_long
from milepost.models.training import fit_and_save, with_estimate
from milepost.operators.accidents import filter_stationary_reports
from milepost.operators.impact import with_last_movement
from milepost.rules import EXIT_LANE, JAM_MPH, REPORT_INTERVAL_S, SPEED_LIMIT_MPH
from milepost.schemas import PLACE_KEYS
from milepost.sources.workspace import materialize

# Length of a stop's observation window, measured from its first report.
OBSERVATION_WINDOW_S = 600

FEATURES = ("log_duration", "shared_share", "on_shoulder", "approach_spd")


def label_reports(reports: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Label reports with `is_accident` by majority vote, dropping those with a tie or no verdicts."""
    majority_labels = (
        verdicts.groupBy("report_id")
        .agg((count_if("is_accident") - count_if(~col("is_accident"))).alias("margin"))
        .where("margin != 0")
        .selectExpr("report_id", "margin > 0 AS is_accident")
    )
    return reports.join(majority_labels, "report_id")


def with_stop_features(first_reports: DataFrame, reports: DataFrame) -> DataFrame:
    """Add `FEATURES` to the first report of each stop. Features are derived only from reports, never from verdicts."""
    first_reports = materialize(first_reports)
    place_slot_keys = [*PLACE_KEYS, "slot"]
    stationary = (
        filter_stationary_reports(reports)
        .select(*PLACE_KEYS, bucket("time_s", REPORT_INTERVAL_S).alias("slot"), "vid")
        .distinct()
    )
    vehicle_counts = stationary.groupBy(*place_slot_keys).agg(
        count("*").alias("n_vehicles")
    )
    observation_slots = buckets_between(
        "time_s", as_long("time_s") + OBSERVATION_WINDOW_S, REPORT_INTERVAL_S
    )
    stop_stats = (
        first_reports.select(
            "report_id", "vid", *PLACE_KEYS, explode(observation_slots).alias("slot")
        )
        .join(stationary, [*place_slot_keys, "vid"], "left_semi")
        .join(vehicle_counts, place_slot_keys)
        .groupBy("report_id")
        .agg(
            log1p(count("*")).alias("log_duration"),
            avg((col("n_vehicles") > 1).cast("int")).alias("shared_share"),
        )
    )
    return (
        with_last_movement(first_reports.withColumn("time1", col("time_s")), reports)
        .join(stop_stats, "report_id", "left")
        .fillna({"log_duration": 0.0, "shared_share": 0.0, "last_spd": JAM_MPH})
        .withColumn("on_shoulder", col("lane") == EXIT_LANE)
        .withColumn("approach_spd", clamp("last_spd", 0, SPEED_LIMIT_MPH))
        .select(*first_reports.columns, *FEATURES)
    )


def train_crash_model(examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a logistic regression, regularised because the labels are scarce and noisy."""
    labelled = examples.withColumn("label", col("is_accident").cast("double"))
    estimator = LogisticRegression(family="binomial", regParam=0.1, tol=1e-3)
    return fit_and_save(labelled, FEATURES, estimator, model_path, untrained=0.5)


def score_stops(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `score`, the predicted probability that a stop is a crash."""
    return with_estimate(model, examples).withColumnRenamed("estimate", "score")
