"""Queries on speeding."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import speeding
from milepost.queries.terms import (
    COUNT_ALERTS_CTE,
    REPORTS_CTE,
    SIGHTINGS_CTE,
    TRACKS_CTE,
)
from milepost.sources.tables import read_complete_reports


def speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a fine for every stored report above 90 mph."""
    return speeding.speed_fines(read_complete_reports(spark, data_dir)).select(
        "report_id", *speeding.FINE_FIELDS
    )


SPEED_FINES_SQL = f"""
WITH {REPORTS_CTE}
SELECT report_id, time_s, vid, xway, seg, dir, spd FROM reports WHERE spd > 90
"""


def speeding_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each run of consecutive speeding reports into one offence."""
    return speeding.speeding_episodes(read_complete_reports(spark, data_dir))


SPEEDING_EPISODES_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE},
numbered AS (
    SELECT *, sum((NOT linked OR spd <= 90)::INT) OVER (PARTITION BY vid ORDER BY time_s) AS episode FROM tracks
)
SELECT vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, arg_min(seg, time_s) AS first_seg,
       arg_max(seg, time_s) AS last_seg, count(*) AS n_reports, max(spd) AS top_spd
FROM numbered WHERE spd > 90 GROUP BY vid, xway, dir, episode
"""


def top_speeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten vehicles with the most speeding offences on each highway."""
    return speeding.top_speeders(read_complete_reports(spark, data_dir))


TOP_SPEEDERS_SQL = f"""
WITH {REPORTS_CTE}
SELECT xway, (row_number() OVER (PARTITION BY xway ORDER BY n_offences DESC, top_spd DESC, vid))::INT AS rank_no,
       vid, n_offences, top_spd
FROM (
    SELECT xway, vid, count(DISTINCT time_s) AS n_offences, max(spd) AS top_spd FROM reports WHERE spd > 90 GROUP BY ALL
)
QUALIFY rank_no <= 10
"""


def speeding_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up speeding counts by segment, direction, highway and network."""
    return speeding.speeding_rollup(read_complete_reports(spark, data_dir))


SPEEDING_ROLLUP_SQL = f"""
WITH {REPORTS_CTE}
SELECT CASE WHEN xway IS NULL THEN 'network' WHEN dir IS NULL THEN 'highway' WHEN seg IS NULL THEN 'direction'
            ELSE 'segment' END AS level,
       xway, dir, seg, count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_fines,
       count(DISTINCT vid) FILTER (spd > 90) AS n_fined_vehicles, n_fines / n_reports AS fine_share
FROM reports GROUP BY ROLLUP (xway, dir, seg) HAVING n_reports > 0
"""


def speed_limit_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the fines that speed limits from 50 to 120 mph would have produced."""
    return speeding.speed_limit_what_if(read_complete_reports(spark, data_dir))


SPEED_LIMIT_WHAT_IF_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT mph::INT AS limit_mph,
       (SELECT count(*) FROM reports WHERE spd > mph) AS n_speed_fines,
       (SELECT count(DISTINCT vid) FROM reports WHERE spd > mph) AS n_speeders,
       (SELECT count(*) FROM sightings WHERE crossed AND elapsed_s * mph < 18000) AS n_average_speed_fines
FROM generate_series(50, 120, 5) AS limits(mph)
"""


def vehicle_offence_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise fines and accident alerts in one row per vehicle."""
    return speeding.vehicle_offence_summary(read_complete_reports(spark, data_dir))


VEHICLE_OFFENCE_SUMMARY_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}, {COUNT_ALERTS_CTE}
SELECT vid, count(*) AS n_reports, count(*) FILTER (spd > 90) AS n_speed_fines, max(spd) AS top_spd,
       vid IN (SELECT vid FROM sightings WHERE crossed AND elapsed_s < 300) AS average_speed_fine,
       (SELECT count(*) FROM count_alerts a WHERE a.vid = r.vid) AS n_accident_alerts
FROM reports r GROUP BY vid
"""
