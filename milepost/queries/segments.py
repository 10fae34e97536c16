"""Queries on traffic conditions per road segment."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import vehicle_counts
from milepost.operators import corridors, segments
from milepost.queries.terms import CELLS_CTE, COMPONENTS_CTE, REPORTS_CTE, TRACKS_CTE
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_complete_reports
from milepost.sources.workspace import work_folder


def segment_minute_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and speed per segment and minute, with a trailing five-minute average."""
    return segments.segment_minute_traffic(read_complete_reports(spark, data_dir))


SEGMENT_MINUTE_TRAFFIC_SQL = f"""
WITH {REPORTS_CTE}, {CELLS_CTE}
SELECT * EXCLUDE (spd_sum), sum(spd_sum) OVER w / sum(n_reports) OVER w AS trailing_spd FROM cells
WINDOW w AS (PARTITION BY xway, dir, seg ORDER BY minute_no RANGE BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""


def segment_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 95th percentile travel time per segment."""
    return segments.segment_travel_times(read_complete_reports(spark, data_dir))


SEGMENT_TRAVEL_TIMES_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE},
visits AS (
    SELECT xway, dir, seg, lead(time_s::BIGINT) OVER w - time_s AS travel_s
    FROM tracks WHERE NOT linked OR seg != prev_seg
    WINDOW w AS (PARTITION BY vid ORDER BY time_s) QUALIFY linked AND lead(linked) OVER w
)
SELECT xway, dir, seg, count(*) AS n_visits, avg(travel_s) AS avg_s,
       list_sort(list(travel_s))[(50 * count(*) + 99) // 100] AS p50_s,
       list_sort(list(travel_s))[(95 * count(*) + 99) // 100] AS p95_s
FROM visits GROUP BY xway, dir, seg
"""


def segment_manoeuvres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hard braking events and lane changes per segment, as early indicators of dangerous locations."""
    return segments.segment_manoeuvres(read_complete_reports(spark, data_dir))


SEGMENT_MANOEUVRES_SQL = f"""
WITH {REPORTS_CTE}, {TRACKS_CTE}
SELECT xway, dir, seg, count(*) AS n_links, count(*) FILTER (hard) AS n_hard_brakes,
       count(*) FILTER (hard AND spd = 0) AS n_sudden_stops,
       count(*) FILTER (lane != prev_lane AND lane IN (1, 2, 3) AND prev_lane IN (1, 2, 3)) AS n_lane_changes
FROM (SELECT *, time_s::BIGINT - prev_time_s <= 30 AND prev_spd::BIGINT - spd >= 40 AS hard FROM tracks WHERE linked)
GROUP BY ALL
"""


def congestion_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find traffic jams as connected components of congested segment-minute cells."""
    return segments.find_congestion_regions(read_complete_reports(spark, data_dir))


CONGESTION_REGIONS_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {CELLS_CTE},
nodes AS (SELECT *, row_number() OVER (ORDER BY xway, dir, minute_no, seg) AS id FROM cells WHERE avg_spd < 40),
edges AS (
    SELECT a.id AS a, b.id AS b FROM nodes a JOIN nodes b USING (xway, dir)
    WHERE abs(a.seg::BIGINT - b.seg) + abs(a.minute_no - b.minute_no) = 1
), {COMPONENTS_CTE}
SELECT xway, dir, min(minute_no) AS first_minute, arg_min(seg, id) AS first_seg, max(minute_no) AS last_minute,
       min(seg) AS min_seg, max(seg) AS max_seg, count(*) AS n_cells, sum(n_reports)::BIGINT AS n_reports
FROM nodes JOIN components USING (id) GROUP BY xway, dir, component
"""


def corridor_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the travel time for the next ten miles from every segment and minute."""
    return corridors.corridor_travel_times(read_complete_reports(spark, data_dir))


CORRIDOR_TRAVEL_TIMES_SQL = f"""
WITH RECURSIVE {REPORTS_CTE}, {CELLS_CTE},
journeys AS (
    SELECT xway, dir, seg, minute_no, 0 AS travel_s, 0 AS n_observed, 0 AS n_segs FROM cells
    WHERE if(dir = 0, seg BETWEEN 0 AND 90, seg BETWEEN 9 AND 99)
    UNION ALL
    SELECT j.xway, j.dir, j.seg, j.minute_no,
           travel_s + CASE WHEN avg_spd IS NULL THEN 60 WHEN avg_spd < 5 THEN 720
                           ELSE ceil(3600 * n_reports / spd_sum)::INT END,
           n_observed + (avg_spd IS NOT NULL)::INT, n_segs + 1
    FROM journeys j LEFT JOIN cells c ON c.xway = j.xway AND c.dir = j.dir
        AND c.seg = j.seg + if(j.dir = 0, n_segs, -n_segs) AND c.minute_no = j.minute_no + travel_s // 60
    WHERE n_segs < 10
)
SELECT * EXCLUDE (n_segs) FROM journeys WHERE n_segs = 10
"""


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 85th and 99th percentile speed of moving traffic per segment, to help set limits."""
    return segments.speed_percentiles(read_complete_reports(spark, data_dir))


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per segment, highway and network from stored per-delivery summaries."""
    ledger = Ledger(spark, work_folder(spark, "vehicle-summaries"))
    vehicle_counts.store_summaries(read_complete_reports(spark, data_dir), ledger)
    return vehicle_counts.estimate_vehicles(ledger.read(vehicle_counts.SUMMARIES))
