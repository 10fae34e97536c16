"""Queries on average speed in control zones."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs.backtest import run_backtest
from milepost.operators import shared_ids, zones
from milepost.queries.terms import REPORTS_CTE, SIGHTINGS_CTE, TRACKS_CTE
from milepost.sources.tables import read_complete_reports, read_table
from milepost.sources.workspace import work_folder


def control_zone_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports from the control zone (segments 52 to 56)."""
    return zones.filter_zone_reports(read_complete_reports(spark, data_dir))


CONTROL_ZONE_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT * FROM reports WHERE seg BETWEEN 52 AND 56
"""


def zone_crossers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that reported from both ends of the control zone."""
    return zones.find_zone_crossers(read_complete_reports(spark, data_dir))


ZONE_CROSSERS_SQL = f"""
WITH {REPORTS_CTE}
SELECT * FROM (SELECT vid, min(time_s) AS first_at_52 FROM reports WHERE seg = 52 GROUP BY vid)
JOIN (SELECT vid, min(time_s) AS first_at_56 FROM reports WHERE seg = 56 GROUP BY vid) USING (vid)
"""


def zone_elapsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's observed elapsed time and distance in the control zone."""
    return zones.sightings(read_complete_reports(spark, data_dir)).select(
        "vid", "n_reports", "time1", "time2", "elapsed_s", "distance_m"
    )


ZONE_ELAPSED_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT * EXCLUDE (crossed) FROM sightings
"""


def average_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that crossed the control zone in less time than the 60 mph limit allows."""
    return zones.average_speed_fines(read_complete_reports(spark, data_dir))


AVERAGE_SPEED_FINES_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT vid, time1, time2, elapsed_s FROM sightings WHERE crossed AND elapsed_s < 300
"""


def measured_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines from the observed distance rather than the nominal zone length."""
    return zones.measured_speed_fines(read_complete_reports(spark, data_dir))


MEASURED_SPEED_FINES_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT vid, time1, time2, elapsed_s, distance_m, distance_m * 3600 / (1609 * nullif(elapsed_s, 0)) AS avg_mph
FROM sightings WHERE crossed AND distance_m * 3600 > 60 * 1609 * elapsed_s
"""


def disputed_zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles on which the nominal and measured rules disagree, for review before fines are issued."""
    return zones.disputed_fines(read_complete_reports(spark, data_dir))


DISPUTED_ZONE_FINES_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT vid, elapsed_s, distance_m, if(elapsed_s < 300, 'nominal', 'measured') AS fined_by
FROM sightings WHERE crossed AND (elapsed_s < 300) != (distance_m * 3600 > 60 * 1609 * elapsed_s)
"""


def average_speed_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each average-speed fine with its supporting reports."""
    return zones.fine_evidence(read_complete_reports(spark, data_dir))


AVERAGE_SPEED_EVIDENCE_SQL = f"""
WITH {REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT vid, elapsed_s, list_sort(list(DISTINCT struct_pack(time_s, seg, pos, spd))) AS trail
FROM sightings JOIN reports USING (vid)
WHERE crossed AND elapsed_s < 300 AND seg BETWEEN 52 AND 56 GROUP BY vid, elapsed_s
"""

# Requires a `zones` CTE with the columns of `control_zones`.
_CROSSING_FINES_CTE = """
inside AS (
    SELECT zone_id, first_seg, last_seg, 3600 * (last_seg::BIGINT - first_seg + 1) / limit_mph AS min_legal_s, r.*,
           coalesce(time_s::BIGINT - lag(time_s) OVER w > 120, true) AS begins
    FROM reports r JOIN zones z ON seg BETWEEN first_seg AND last_seg AND coalesce(z.dir = r.dir, true)
    WINDOW w AS (PARTITION BY zone_id, vid, xway, r.dir ORDER BY time_s)
),
crossing_fines AS (
    SELECT zone_id, vid, xway, dir, min(time_s) AS time1, max(time_s) AS time2, min_legal_s
    FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY zone_id, vid, xway, dir ORDER BY time_s) AS no FROM inside)
    GROUP BY zone_id, min_legal_s, vid, xway, dir, no
    HAVING bool_or(seg = first_seg) AND bool_or(seg = last_seg) AND time2::BIGINT - time1 < min_legal_s
)"""


def crossing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines, evaluating each crossing of the control zone separately."""
    return zones.crossing_fines(read_complete_reports(spark, data_dir))


CROSSING_FINES_SQL = f"""
WITH {REPORTS_CTE},
zones AS (SELECT 1 AS zone_id, 52 AS first_seg, 56 AS last_seg, NULL::INT AS dir, 60 AS limit_mph), {_CROSSING_FINES_CTE}
SELECT vid, xway, dir, time1, time2, time2::BIGINT - time1 AS elapsed_s FROM crossing_fines
"""


def multi_zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines per crossing in all configured zones."""
    return zones.multi_zone_fines(
        read_complete_reports(spark, data_dir),
        read_table(spark, data_dir, "control_zones"),
    )


MULTI_ZONE_FINES_SQL = f"""
WITH {REPORTS_CTE},
zones AS (SELECT * FROM control_zones WHERE first_seg < last_seg AND limit_mph > 0), {_CROSSING_FINES_CTE}
SELECT * FROM crossing_fines
"""


def attributed_crossing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines per physical vehicle after splitting shared IDs into separate tracks."""
    return shared_ids.attributed_crossing_fines(read_complete_reports(spark, data_dir))


def attribution_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest vehicle attribution by comparing each crossing's fines with known IDs and with all IDs masked."""
    return run_backtest(
        read_complete_reports(spark, data_dir), work_folder(spark, "backtest")
    ).fines


def interpolated_zone_speeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate control zone entry and exit times and compute the average speed between them."""
    return zones.interpolated_zone_speeds(read_complete_reports(spark, data_dir))


INTERPOLATED_ZONE_SPEEDS_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE},
passages AS (
    SELECT vid, xway, dir, prev_time_s, edge, if(pos > prev_pos, edge = 83668, edge = 91713) AS is_entry,
           prev_time_s + (edge - prev_pos) / (pos::BIGINT - prev_pos) * (time_s::BIGINT - prev_time_s) AS at_s,
           row_number() OVER (PARTITION BY vid ORDER BY time_s, abs(edge - prev_pos)) AS no
    FROM (SELECT *, unnest([83668, 91713])::BIGINT AS edge FROM tracks WHERE linked)
    WHERE (prev_pos < edge) != (pos < edge)
)
SELECT a.vid, a.prev_time_s AS time1, a.at_s AS entry_s, b.at_s AS exit_s, 18000 / (b.at_s - a.at_s) AS avg_mph
FROM passages a JOIN passages b ON a.vid = b.vid AND a.no + 1 = b.no AND a.xway = b.xway AND a.dir = b.dir
WHERE a.is_entry AND NOT b.is_entry AND a.edge != b.edge
"""
