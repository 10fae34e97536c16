"""Data quality queries on the typed position reports."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import cleaning
from milepost.operators import quality
from milepost.queries.terms import REPORTS_CTE
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_complete_reports, read_table
from milepost.sources.workspace import work_folder


def report_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count validation failures per delivery and check."""
    return quality.audit_deliveries(read_table(spark, data_dir, "position_reports"))


REPORT_QUALITY_AUDIT_SQL = """
SELECT delivery, check_name, count(*) AS n_rows, count(*) FILTER (failed) AS n_failed
FROM (
    SELECT delivery,
           unnest(['missing', 'time', 'speed', 'lane', 'direction', 'position', 'segment']) AS check_name,
           unnest([list_count([time_s, vid, spd, xway, lane, dir, seg, pos]) < 8, time_s < 0,
                   spd NOT BETWEEN 0 AND 150, lane NOT BETWEEN 0 AND 4, dir NOT IN (0, 1),
                   pos NOT BETWEEN 0 AND 160899, seg != floor(pos / 1609)]) AS failed
    FROM position_reports
)
GROUP BY ALL
"""


def resent_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting reports for the same vehicle and event time."""
    return quality.find_resent_reports(read_table(spark, data_dir, "position_reports"))


RESENT_REPORTS_SQL = """
SELECT vid, time_s, count(*) AS n_rows, count(DISTINCT [spd, xway, lane, dir, seg, pos]) AS n_versions,
       min(report_id) AS first_report_id, max(report_id) AS last_report_id,
       list_where(['spd', 'xway', 'lane', 'dir', 'seg', 'pos'],
                  [count(DISTINCT [spd]) > 1, count(DISTINCT [xway]) > 1, count(DISTINCT [lane]) > 1,
                   count(DISTINCT [dir]) > 1, count(DISTINCT [seg]) > 1, count(DISTINCT [pos]) > 1]) AS changed_fields
FROM position_reports WHERE vid IS NOT NULL AND time_s IS NOT NULL GROUP BY vid, time_s HAVING n_rows > 1
"""


def out_of_order_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reports that arrived out of event-time order."""
    return quality.out_of_order_reports(read_table(spark, data_dir, "position_reports"))


OUT_OF_ORDER_REPORTS_SQL = """
SELECT report_id, vid, time_s, max(time_s) OVER (ORDER BY report_id) AS high_time,
       high_time::BIGINT - time_s AS behind_s
FROM position_reports QUALIFY time_s < high_time
"""


def lateness_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reports a stream could drop at each allowed lateness, to help choose a watermark delay."""
    return quality.lateness_what_if(read_table(spark, data_dir, "position_reports"))


LATENESS_WHAT_IF_SQL = f"""
WITH late AS ({OUT_OF_ORDER_REPORTS_SQL})
SELECT lateness_s, count(report_id) AS n_too_late, count(DISTINCT vid) AS n_vehicles,
       n_too_late / (SELECT nullif(count(time_s), 0) FROM position_reports) AS late_share
FROM unnest([0, 30, 120, 300, 600, 1200, 3600, 86400]) AS allowances(lateness_s) LEFT JOIN late ON behind_s > lateness_s
GROUP BY lateness_s
"""


def reporting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vehicle's report gaps with the 30-second interval that accident detection depends on."""
    return quality.reporting_cadence(read_table(spark, data_dir, "position_reports"))


REPORTING_CADENCE_SQL = """
SELECT vid, count(*) AS n_times, count(*) FILTER (gap = 30) AS n_regular, count(*) FILTER (gap < 30) AS n_short,
       count(*) FILTER (gap BETWEEN 31 AND 120) AS n_long, count(*) FILTER (gap > 120) AS n_breaks,
       max(gap) AS longest_gap_s
FROM (
    SELECT vid, time_s::BIGINT - lag(time_s) OVER (PARTITION BY vid ORDER BY time_s) AS gap
    FROM (SELECT DISTINCT vid, time_s FROM position_reports WHERE vid IS NOT NULL AND time_s IS NOT NULL)
)
GROUP BY vid
"""


def impossible_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared or faulty vehicle IDs from impossible position jumps. Their fines are unreliable."""
    return quality.impossible_movements(read_complete_reports(spark, data_dir))


IMPOSSIBLE_MOVEMENTS_SQL = f"""
WITH {REPORTS_CTE},
steps AS (
    SELECT vid, time_s, time_s::BIGINT - lag(time_s) OVER w AS dt,
           if(xway = lag(xway) OVER w, abs(pos::BIGINT - lag(pos) OVER w) > 200 + 70 * dt, dt < 30) AS jump
    FROM (SELECT DISTINCT vid, time_s, xway, pos FROM reports)
    WINDOW w AS (PARTITION BY vid ORDER BY time_s, xway, pos)
)
SELECT vid, count(*) AS n_entries, count(*) FILTER (jump) AS n_jumps,
       min(time_s) FILTER (jump) AS first_jump_s, max(time_s) FILTER (jump) AS last_jump_s
FROM steps GROUP BY vid HAVING n_jumps > 0
"""


def report_cleaning_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the feed of error codes, superseded resends and position outliers, and return each report's outcome."""
    ledger = Ledger(spark, work_folder(spark, "cleaning"))
    cleaning.clean_reports(read_table(spark, data_dir, "position_reports"), ledger)
    return cleaning.read_cleaning_outcomes(ledger)


CLEANING_OUTCOMES_SQL = """
WITH screened AS (
    SELECT *, CASE
        WHEN list_count([time_s, vid, spd, xway, lane, dir, pos]) < 7 THEN 'missing'
        WHEN time_s < 0 OR spd NOT BETWEEN 0 AND 150 OR lane NOT BETWEEN 0 AND 4 OR dir NOT IN (0, 1)
            OR pos NOT BETWEEN 0 AND 160899 THEN 'out_of_range' END AS fault
    FROM position_reports
),
valid AS (SELECT report_id, vid, xway, dir, time_s::BIGINT AS t, pos::BIGINT AS x FROM screened WHERE fault IS NULL),
latest AS (
    SELECT a.* FROM valid a ANTI JOIN valid b
    ON (a.vid, a.t, a.xway, a.dir) = (b.vid, b.t, b.xway, b.dir) AND b.report_id > a.report_id AND abs(a.x - b.x) <= 200
),
ahead AS (SELECT *, t // 120 + unnest([0, 1]) AS slot FROM latest),
fits AS (
    SELECT a.vid, a.xway, a.report_id AS id1, b.report_id AS id2, a.t AS t1, b.t AS t2
    FROM ahead a JOIN latest b ON a.vid = b.vid AND a.xway = b.xway AND a.slot = b.t // 120
    WHERE b.t - a.t BETWEEN 1 AND 120 AND abs(a.x - b.x) <= 200 + 70 * (b.t - a.t)
),
glitches AS (
    SELECT report_id FROM (FROM latest WHERE report_id NOT IN (SELECT unnest([id1, id2]) FROM fits)) l
    SEMI JOIN fits f ON f.vid = l.vid AND f.xway = l.xway AND t1 < t AND t < t2
),
judged AS (
    SELECT *, coalesce(fault, CASE
        WHEN report_id NOT IN (SELECT report_id FROM latest) THEN 'superseded'
        WHEN report_id IN (FROM glitches) THEN 'glitch' ELSE 'kept' END) AS outcome
    FROM screened
)
SELECT report_id, vid, time_s, outcome, if(outcome = 'kept', pos // 1609, NULL) AS clean_seg FROM judged
"""
