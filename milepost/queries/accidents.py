"""Queries on accidents and their effect on traffic."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators import accidents, impact, shared_ids, stops
from milepost.queries.terms import (
    COMPONENTS_CTE,
    COUNT_ALERTS_CTE,
    REPORTS_CTE,
    STOPS_CTE,
    WINDOW_ALERTS_CTE,
)
from milepost.sources.tables import read_complete_reports


def stationary_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored reports of stationary vehicles."""
    return accidents.filter_stationary_reports(read_complete_reports(spark, data_dir))


STATIONARY_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT * FROM reports WHERE spd = 0
"""


def accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever a vehicle is stationary at one position for four consecutive reports."""
    return accidents.accident_alerts(read_complete_reports(spark, data_dir))


ACCIDENT_ALERTS_SQL = f"""
WITH {REPORTS_CTE}, {COUNT_ALERTS_CTE}
SELECT * FROM count_alerts
"""


def attributed_accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accident alerts per physical vehicle, after disambiguating shared vehicle IDs."""
    return shared_ids.attributed_accident_alerts(read_complete_reports(spark, data_dir))


def accident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert per 120 s sliding window in which a vehicle has four reports and is always stopped in one place."""
    return accidents.accident_windows(read_complete_reports(spark, data_dir))


ACCIDENT_WINDOWS_SQL = f"""
WITH {REPORTS_CTE}, {WINDOW_ALERTS_CTE}
SELECT * FROM window_alerts
"""


def accident_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the alerts raised by the count rule and the window rule."""
    return accidents.compare_rules(read_complete_reports(spark, data_dir))


ACCIDENT_RULE_COMPARISON_SQL = f"""
WITH {REPORTS_CTE}, {COUNT_ALERTS_CTE}, {WINDOW_ALERTS_CTE}
SELECT DISTINCT vid, time1, time2, c.pos IS NOT NULL AS by_count, w.pos IS NOT NULL AS by_window
FROM count_alerts c FULL JOIN window_alerts w USING (vid, time1, time2)
"""


def vehicle_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per vehicle stop."""
    return stops.vehicle_stops(read_complete_reports(spark, data_dir))


VEHICLE_STOPS_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE}
SELECT *, time2::BIGINT - time1 >= 90 AS is_accident FROM stops
"""


def collision_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of vehicles that were stopped at the same position at the same time."""
    return stops.find_collision_pairs(
        stops.find_accidents(read_complete_reports(spark, data_dir))
    )


COLLISION_PAIRS_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE}
SELECT a.vid AS vid_a, b.vid AS vid_b, xway, dir, seg, pos,
       greatest(a.time1, b.time1) AS overlap_start, least(a.time2, b.time2) AS overlap_end
FROM accidents a JOIN accidents b USING (xway, dir, seg, pos)
WHERE a.vid < b.vid AND overlap_start <= overlap_end
"""


def incident_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster nearby accidents that overlap in time into incidents, such as pile-ups."""
    return stops.cluster_incidents(
        stops.find_accidents(read_complete_reports(spark, data_dir))
    )


INCIDENT_CLUSTERS_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {STOPS_CTE},
nodes AS (SELECT *, row_number() OVER (ORDER BY time1, vid, xway, dir, seg, pos) AS id FROM accidents),
edges AS (
    SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b USING (xway, dir)
    WHERE abs(a.pos::BIGINT - b.pos) <= 500 AND a.time1 <= b.time2 AND b.time1 <= a.time2
), {COMPONENTS_CTE}
SELECT xway, dir, min(time1) AS start_s, first(pos ORDER BY time1, pos) AS first_pos, max(time2) AS end_s,
       min(pos) AS min_pos, max(pos) AS max_pos, count(*) AS n_accidents, count(DISTINCT vid) AS n_vehicles
FROM nodes JOIN components USING (id) GROUP BY xway, dir, component
"""


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank segments by accident count and compute their accident rate relative to traffic volume."""
    reports = read_complete_reports(spark, data_dir)
    return stops.rank_accident_hotspots(
        stops.vehicle_stops(reports).where("is_accident"), reports
    )


ACCIDENT_HOTSPOTS_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE}
SELECT *, 1000 * n_accidents / n_vehicles AS per_1000_vehicles,
       (rank() OVER (PARTITION BY xway ORDER BY n_accidents DESC))::INT AS hotspot_rank
FROM (
    SELECT xway, dir, seg, count(*) AS n_accidents, sum(time2 - time1)::BIGINT AS stopped_s FROM accidents GROUP BY ALL
)
JOIN (SELECT xway, dir, seg, count(DISTINCT vid) AS n_vehicles FROM reports GROUP BY ALL) USING (xway, dir, seg)
"""


def accident_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warnings for moving vehicles up to five miles behind a detected accident."""
    reports = read_complete_reports(spark, data_dir)
    return impact.accident_warnings(stops.find_accidents(reports), reports)


ACCIDENT_WARNINGS_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE},
ahead AS (
    SELECT report_id, r.vid, time_s, a.vid AS accident_vid, (a.pos::BIGINT - r.pos) * if(dir = 0, 1, -1) AS ahead_m
    FROM reports r JOIN accidents a USING (xway, dir)
    WHERE spd > 0 AND r.vid != a.vid AND time_s BETWEEN time1::BIGINT + 90 AND time2 AND ahead_m BETWEEN 0 AND 8045
)
SELECT * EXCLUDE (ahead_m), ahead_m::INT AS distance_m FROM ahead
QUALIFY row_number() OVER (PARTITION BY report_id ORDER BY ahead_m, accident_vid) = 1
"""


def accident_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each accident slowed the traffic in the two miles behind it."""
    reports = read_complete_reports(spark, data_dir)
    return impact.accident_slowdown(stops.find_accidents(reports), reports)


ACCIDENT_SLOWDOWN_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE},
traffic AS (
    SELECT a.*, time_s, spd FROM accidents a JOIN reports r ON r.xway = a.xway AND r.dir = a.dir
    WHERE r.vid != a.vid AND time_s BETWEEN time1::BIGINT - 300 AND time2
      AND (a.pos::BIGINT - r.pos) * if(a.dir = 0, 1, -1) BETWEEN 0 AND 3218
)
SELECT vid, xway, dir, seg, pos, time1, time2,
       count(*) FILTER (time_s < time1) AS n_before, avg(spd) FILTER (time_s < time1) AS mph_before,
       count(*) FILTER (time_s >= time1) AS n_during, avg(spd) FILTER (time_s >= time1) AS mph_during
FROM accidents LEFT JOIN traffic USING (vid, xway, dir, seg, pos, time1, time2) GROUP BY ALL
"""


def speed_before_accident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicle's last moving speed before each accident, and whether it had recently been speeding."""
    reports = read_complete_reports(spark, data_dir)
    return impact.with_last_movement(stops.find_accidents(reports), reports)


SPEED_BEFORE_ACCIDENT_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE}
SELECT a.*, max(time_s) AS last_time, arg_max(spd, (time_s, report_id)) AS last_spd,
       count(*) FILTER (spd > 90 AND time_s >= time1::BIGINT - 300) > 0 AS was_speeding
FROM accidents a LEFT JOIN (SELECT * FROM reports WHERE spd > 0) r ON r.vid = a.vid AND time_s < time1
GROUP BY ALL
"""
