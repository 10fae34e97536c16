"""Queries on vehicle tracks, trips and windows."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import shared_ids, tracks, windows
from milepost.queries.terms import REPORTS_CTE, TRACKS_CTE, WINDOWED_REPORTS_CTE
from milepost.sources.tables import read_complete_reports, read_table

_TRIPS_CTE = """
trips AS (
    SELECT vid, trip_no::BIGINT AS trip_no, xway, dir, min(time_s) AS time1, max(time_s) AS time2,
           arg_min(seg, time_s) AS first_seg, arg_max(seg, time_s) AS last_seg, count(*) AS n_reports,
           avg(spd) AS avg_spd, sum(if(linked, abs(pos::BIGINT - prev_pos), 0))::BIGINT AS distance_m
    FROM (SELECT *, sum((NOT linked)::INT) OVER (PARTITION BY vid ORDER BY time_s) AS trip_no FROM tracks)
    GROUP BY ALL
)"""


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's reports into trips."""
    return tracks.vehicle_trips(read_complete_reports(spark, data_dir))


VEHICLE_TRIPS_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE}, {_TRIPS_CTE}
SELECT * FROM trips
"""


def origin_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips by origin and destination segment on each highway."""
    return tracks.origin_destination_counts(read_complete_reports(spark, data_dir))


ORIGIN_DESTINATION_COUNTS_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE}, {_TRIPS_CTE}
SELECT xway, dir, first_seg AS origin_seg, last_seg AS destination_seg, count(*) AS n_trips,
       count(DISTINCT vid) AS n_vehicles, avg(time2 - time1) AS avg_duration_s
FROM trips WHERE n_reports > 1 GROUP BY ALL
"""


def resampled_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample all vehicle tracks onto a common 30-second time grid."""
    return tracks.resample_tracks(read_complete_reports(spark, data_dir))


RESAMPLED_TRACKS_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE},
ticks AS (
    SELECT *, (tick - prev_time_s) / (time_s::BIGINT - prev_time_s) AS share
    FROM (SELECT *, (floor(time_s / 30)::BIGINT - unnest([0, 1, 2, 3])) * 30 AS tick FROM tracks WHERE linked)
    WHERE prev_time_s < tick AND tick < time_s
)
SELECT vid, time_s AS tick_s, xway, dir, pos::DOUBLE AS pos, spd::DOUBLE AS spd, true AS observed
FROM tracks WHERE time_s % 30 = 0
UNION ALL
SELECT vid, tick::INT, xway, dir, prev_pos + share * (pos::BIGINT - prev_pos),
       prev_spd + share * (spd::BIGINT - prev_spd), false
FROM ticks
"""


def window_speed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vehicle's speeds in 120 s windows that slide by 30 s."""
    return windows.window_speed_sums(read_complete_reports(spark, data_dir))


WINDOW_SPEED_SUM_SQL = f"""
WITH {REPORTS_CTE}, {WINDOWED_REPORTS_CTE}
SELECT vid, window_start, max(time_s) AS last_time, sum(spd)::DOUBLE AS speed_sum FROM windowed GROUP BY ALL
"""


def stationary_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sliding count windows of size four over each vehicle's stationary reports."""
    return windows.stationary_count_windows(read_complete_reports(spark, data_dir))


STATIONARY_COUNT_WINDOWS_SQL = f"""
WITH {REPORTS_CTE}
SELECT report_id, vid, min(time_s) OVER w AS time1, time_s AS time2, (count(*) OVER w)::INT AS n_reports
FROM reports WHERE spd = 0 WINDOW w AS (PARTITION BY vid ORDER BY time_s, report_id ROWS 3 PRECEDING)
"""


def vehicle_track_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a deterministic 10% sample of vehicles, keeping all their rows so per-vehicle rules still work."""
    return tracks.sample_vehicles(read_table(spark, data_dir, "position_reports"))


def split_shared_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete report to the track of the physical vehicle that sent it."""
    return shared_ids.split_shared_tracks(read_complete_reports(spark, data_dir))
