"""Tests for model accuracy on held-out data and for feature leakage."""

import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import Observation
from pyspark.sql.functions import col, count, desc, when

from milepost.models import (
    crashes,
    driving_styles,
    speed_forecast,
    unusual_trips,
    zone_time,
)
from milepost.operators.zones import find_full_crossings
from milepost.queries import models
from milepost.queries.terms import CELLS_CTE, REPORTS_CTE
from milepost.queries.tracks import VEHICLE_TRIPS_SQL
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.tables import read_complete_reports
from tests.support import (
    make_moving_reports,
    make_report,
    create_reports_df,
    rows,
    fetch_sql_rows,
    make_stationary_reports,
    table,
)

# A timestamp in the middle of the second recording.
CUTOFF_S = 2_163_615


class TestCrashes:
    def test_crashes_rank_above_other_stops(self, spark, data_root):
        scored = models.accident_classifier(spark, str(data_root / "sf0.1")).toPandas()
        n_crashes = scored.is_accident.sum()
        n_others = (~scored.is_accident).sum()
        concordant_pairs = (
            scored.score.rank()[scored.is_accident].sum()
            - n_crashes * (n_crashes + 1) / 2
        )
        assert concordant_pairs / (n_crashes * n_others) >= 0.8

    def test_scores_every_labelled_holdout_report(self, spark, data_dir):
        sql = f"""
            WITH {REPORTS_CTE}
            SELECT report_id, vid, avg(is_accident::INT) > 0.5 FROM reports JOIN stop_labels USING (report_id)
            WHERE time_s >= 86400 GROUP BY ALL HAVING avg(is_accident::INT) != 0.5
        """
        scored = rows(models.accident_classifier(spark, str(data_dir)))
        assert [row[:3] for row in scored] == fetch_sql_rows(sql, data_dir)
        assert all(0 <= score <= 1 for *_, score in scored)

    @pytest.mark.parametrize("verdicts", [[True, False], [False, False], [None, None]])
    def test_saved_model_scores_unlabelled_stops(self, spark, tmp_path, verdicts):
        reports = create_reports_df(
            spark,
            make_stationary_reports(1, 0, 9)
            + make_stationary_reports(2, 0, 2, pos=50, lane=4)
            + make_stationary_reports(3, 0, 9),
        )
        labels = table(spark, zip((1, 10), verdicts), TABLE_SCHEMAS["stop_labels"])
        examples = crashes.with_stop_features(
            reports.where("time_s = 0"), reports
        ).cache()
        crashes.train_crash_model(
            crashes.label_reports(examples, labels), str(tmp_path / "model")
        )
        scores = dict(
            rows(
                crashes.score_stops(
                    PipelineModel.load(str(tmp_path / "model")), examples
                ),
                "vid",
                "score",
            )
        )
        assert scores[3] > scores[2] if True in verdicts else scores[3] == scores[2]

    def test_newly_trained_model_scores_stops_in_session_with_observed_metrics(
        self, spark, tmp_path
    ):
        session = spark.newSession()
        session.range(1).observe(Observation(), count("*")).collect()
        features = (f"id AS {name}" for name in crashes.FEATURES)
        examples = session.range(4).selectExpr("id", "id > 1 AS is_accident", *features)
        model = crashes.train_crash_model(examples, str(tmp_path / "model"))
        scores = rows(crashes.score_stops(model, examples), "id", "score")
        assert [score > 0.5 for _, score in scores] == [False, False, True, True]


class TestZoneTime:
    def test_outperforms_training_median_baseline(self, spark, sample_dir):
        crossings = find_full_crossings(
            read_complete_reports(spark, sample_dir)
        ).toPandas()
        median_s = crossings.elapsed_s[crossings.time2 < 86400].median()
        scored = models.zone_time_model(spark, sample_dir).toPandas()
        assert (scored.predicted_s - scored.elapsed_s).abs().mean() <= 0.95 * (
            median_s - scored.elapsed_s
        ).abs().mean()

    def test_every_holdout_crossing_has_finite_prediction(self, spark, data_dir):
        crossings = (
            find_full_crossings(read_complete_reports(spark, str(data_dir)))
            .where("time2 >= 86400")
            .drop("time2")
        )
        scored = rows(models.zone_time_model(spark, str(data_dir)))
        assert [row[:-1] for row in scored] == rows(crossings)
        assert np.isfinite([row[-1] for row in scored]).all()

    def test_features_ignore_reports_after_zone_entry(self, spark, sample_dir):
        reports = read_complete_reports(spark, sample_dir)
        perturbed_reports = reports.withColumn(
            "spd", when(col("time_s") > CUTOFF_S, 7).otherwise(col("spd"))
        )
        expected, actual = (
            rows(zone_time.build_crossing_examples(df).where(f"time1 <= {CUTOFF_S}"))
            for df in (reports, perturbed_reports)
        )
        np.testing.assert_allclose(actual, expected)


class TestSpeedForecast:
    def test_outperforms_persistence_baseline(self, spark, sample_dir):
        scored = models.segment_speed_forecast(spark, sample_dir).toPandas()
        rmse = [
            np.sqrt(((scored[name] - scored.avg_spd) ** 2).mean())
            for name in ("predicted_spd", "previous_spd")
        ]
        assert rmse[0] <= 0.95 * rmse[1]

    def test_every_holdout_cell_with_previous_minute_has_finite_prediction(
        self, spark, data_dir
    ):
        sql = f"""
            WITH {REPORTS_CTE}, {CELLS_CTE}
            SELECT xway, dir, seg, c.minute_no, p.avg_spd, c.avg_spd AS target
            FROM cells c JOIN cells p USING (xway, dir, seg)
            WHERE c.minute_no >= 1440 AND p.minute_no = c.minute_no - 1
        """
        scored = rows(models.segment_speed_forecast(spark, str(data_dir)))
        np.testing.assert_allclose(
            [row[:-1] for row in scored], fetch_sql_rows(sql, data_dir), rtol=1e-12
        )
        assert np.isfinite([row[-1] for row in scored]).all()

    def test_features_ignore_target_minute(self, spark, sample_dir):
        minute = CUTOFF_S // 60
        reports = read_complete_reports(spark, sample_dir)
        perturbed_reports = reports.withColumn(
            "spd", when(col("time_s") >= minute * 60, 7).otherwise(col("spd"))
        )
        expected, actual = (
            rows(
                speed_forecast.build_forecast_examples(df)
                .where(f"minute_no = {minute}")
                .drop("avg_spd")
            )
            for df in (reports, perturbed_reports)
        )
        assert actual == expected != []


class TestDrivingStyles:
    def test_finds_four_compact_clusters_ordered_by_speed(self, spark, sample_dir):
        styles = models.driving_style_clusters(spark, sample_dir).toPandas()
        points = styles[list(driving_styles.FEATURES)].to_numpy()
        points = (points - points.mean(axis=0)) / points.std(axis=0)
        centroids = np.array(
            [points[styles.style_no == style].mean(axis=0) for style in range(4)]
        )
        squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == styles.style_no).mean() >= 0.95
        assert (
            squared_distances[np.arange(len(points)), styles.style_no].sum()
            <= (points**2).sum() / 2
        )
        assert list(centroids[:, 0]) == sorted(centroids[:, 0])

    def test_features_match_reference_sql(self, spark, data_dir):
        sql = f"""
            WITH {REPORTS_CTE}
            SELECT vid, avg(spd), stddev_pop(spd), avg((spd > 90)::INT) FROM reports
            WHERE spd BETWEEN 1 AND 150 GROUP BY vid HAVING count(*) >= 10
        """
        styles = rows(models.driving_style_clusters(spark, str(data_dir)))
        np.testing.assert_allclose(
            [row[:-1] for row in styles], fetch_sql_rows(sql, data_dir), atol=1e-9
        )

    @pytest.mark.parametrize(
        "speeds, expected", [([50, 50], [0, 0]), ([70, 50, 70], [1, 0, 1])]
    )
    def test_handles_fewer_distinct_points_than_clusters(self, spark, speeds, expected):
        traffic = [
            report
            for vid, spd in enumerate(speeds)
            for report in make_moving_reports(vid, 0, 0, spd, 10)
        ]
        styles = driving_styles.cluster_driving_styles(
            create_reports_df(spark, traffic)
        )
        assert rows(styles, "vid", "style_no") == list(enumerate(expected))


class TestUnusualTrips:
    def test_every_trip_has_finite_score(self, spark, data_dir):
        trip_columns = "vid, xway, dir, time1, time2, n_reports"
        scored = rows(
            models.unusual_trip_scores(spark, str(data_dir)),
            *trip_columns.split(", "),
            "track_id",
            "score",
        )
        shared_vids = {row[0] for row in scored if row[-2] != 0}
        reference_trips = fetch_sql_rows(
            f"SELECT {trip_columns} FROM ({VEHICLE_TRIPS_SQL})", data_dir
        )
        assert [row[:-2] for row in scored if row[0] not in shared_vids] == [
            trip for trip in reference_trips if trip[0] not in shared_vids
        ]
        position_counts_sql = f"WITH {REPORTS_CTE} SELECT vid, count(DISTINCT (xway, dir, time_s, pos)) FROM reports GROUP BY vid"
        for vid, n_positions in fetch_sql_rows(position_counts_sql, data_dir):
            assert vid not in shared_vids or n_positions == sum(
                row[5] for row in scored if row[0] == vid
            )
        assert np.isfinite([row[-1] for row in scored]).all()

    def test_injected_anomalies_score_highest_with_expected_aspect(
        self, spark, tmp_path
    ):
        rng = random.Random(11)
        traffic = [
            report
            for vid in range(300)
            for report in make_moving_reports(vid, vid, vid, rng.randrange(52, 68), 20)
        ]
        traffic = [
            report | {"vid": 0} if report["vid"] % 10 == 0 else report
            for report in traffic
        ]
        speeder = make_moving_reports(0, 7, 0, 125, 10)
        stuck_receiver = [make_report(30 * n, 1002, 60, 5000) for n in range(20)]
        on_shoulder = make_moving_reports(1003, 0, 0, 60, 20, lane=4)
        features = unusual_trips.build_binned_features(
            create_reports_df(spark, traffic + speeder + stuck_receiver + on_shoulder)
        )
        scores = unusual_trips.score_trips(
            features,
            unusual_trips.fit_segment_profile(features, str(tmp_path / "profile")),
        )
        top_anomalies = rows(
            scores.orderBy(desc("score")).limit(3), "vid", "main_aspect"
        )
        assert top_anomalies == [(0, "speed"), (1002, "position"), (1003, "lane")]
