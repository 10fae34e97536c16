"""Cluster vehicles into driving styles by the mean and standard deviation of their speed and their speeding rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from milepost.functions.road import is_speeding
from milepost.rules import MAX_PLAUSIBLE_MPH
from milepost.sources.workspace import materialize

FEATURES = ("avg_spd", "sd_spd", "speeding_share")

# A feature with a smaller standard deviation is constant up to rounding error.
_MIN_STDDEV = 1e-9


def compute_driving_features(reports: DataFrame, min_reports: int = 10) -> DataFrame:
    """Compute `FEATURES` for each vehicle that has at least `min_reports` reports with a plausible, non-zero speed."""
    return (
        reports.where(col("spd").between(1, MAX_PLAUSIBLE_MPH))
        .groupBy("vid")
        .agg(
            count("*").alias("n_reports"),
            avg("spd").alias("avg_spd"),
            stddev_pop("spd").alias("sd_spd"),
            avg(is_speeding().cast("int")).alias("speeding_share"),
        )
        .where(col("n_reports") >= min_reports)
        .drop("n_reports")
    )


def cluster_driving_styles(
    reports: DataFrame, n_styles: int = 4, seed: int = 0
) -> DataFrame:
    """Return each vehicle's features and `style_no`, from k-means on standardised features. Style 0 is the slowest."""
    vehicle_features = materialize(compute_driving_features(reports))
    feature_stats = vehicle_features.agg(
        *(struct(avg(name), stddev_pop(name)) for name in FEATURES)
    ).first()
    if not any(stddev and stddev > _MIN_STDDEV for _, stddev in feature_stats):
        return vehicle_features.withColumn("style_no", lit(0))

    standardised = (
        (col(name) - mean) / stddev if stddev > _MIN_STDDEV else lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, feature_stats)
    )
    vectorised = vehicle_features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    model = KMeans(k=n_styles, seed=seed, maxIter=50, tol=0.01).fit(vectorised)
    clusters_by_speed = sorted(
        enumerate(model.clusterCenters()), key=lambda cluster: cluster[1][0]
    )
    style_no = (
        array_position(
            lit([cluster_id for cluster_id, _ in clusters_by_speed]), col("prediction")
        )
        - 1
    )
    return model.transform(vectorised).select(
        "vid", *FEATURES, style_no.cast("int").alias("style_no")
    )
