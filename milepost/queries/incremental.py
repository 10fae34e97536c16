"""Queries that build stored tables incrementally, one delivery at a time."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import incremental
from milepost.queries.terms import REPORTS_CTE
from milepost.sources.ledger import Ledger, Update
from milepost.sources.tables import read_table
from milepost.sources.workspace import work_folder

_CUMULATIVE_REPORTS_CTE = f"""{REPORTS_CTE},
deliveries AS (SELECT delivery, lead(delivery) OVER (ORDER BY delivery) AS next FROM reports GROUP BY delivery),
so_far AS (SELECT d.*, r.* EXCLUDE (delivery) FROM deliveries d JOIN reports r ON r.delivery <= d.delivery)"""


def _apply_all_deliveries(spark: SparkSession, data_dir: str, update: Update) -> Ledger:
    ledger = Ledger(spark, work_folder(spark, "deliveries"))
    incremental.apply_deliveries(
        read_table(spark, data_dir, "position_reports"), ledger, update
    )
    return ledger


def report_store_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the report store and return the current reports."""
    ledger = _apply_all_deliveries(spark, data_dir, incremental.update_report_store)
    ledger.compact(incremental.REPORT_STORE)
    return ledger.read(incremental.REPORT_STORE)


CURRENT_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT * FROM reports QUALIFY report_id = max(report_id) OVER (PARTITION BY vid, time_s)
"""


def incremental_zone_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of average-speed fines issued, amended or withdrawn by each delivery."""
    ledger = _apply_all_deliveries(spark, data_dir, incremental.update_zone_fines)
    return ledger.read(incremental.ZONE_FINE_LOG).select(
        "delivery", "vid", "change_kind", "elapsed_s"
    )


ZONE_FINE_LOG_SQL = f"""
WITH {_CUMULATIVE_REPORTS_CTE},
states AS (
    SELECT delivery, vid, max(time_s)::BIGINT - min(time_s) AS elapsed_s,
           if(bool_or(seg = 52) AND bool_or(seg = 56) AND elapsed_s < 300, elapsed_s, NULL) AS fine
    FROM so_far WHERE seg BETWEEN 52 AND 56 GROUP BY delivery, vid
)
SELECT delivery, vid,
       CASE WHEN earlier IS NULL THEN 'issued' WHEN fine IS NULL THEN 'withdrawn' ELSE 'amended' END AS change_kind,
       elapsed_s
FROM (SELECT *, lag(fine) OVER (PARTITION BY vid ORDER BY delivery) AS earlier FROM states)
WHERE fine IS DISTINCT FROM earlier
"""


def incremental_stop_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change log of stops added to or removed from the stored table by each delivery."""
    return _apply_all_deliveries(spark, data_dir, incremental.update_stops).read(
        incremental.STOP_LOG
    )


STOP_LOG_SQL = f"""
WITH {_CUMULATIVE_REPORTS_CTE},
times AS (
    SELECT *, coalesce(time_s::BIGINT - lag(time_s) OVER w > 30, true) AS begins FROM so_far WHERE spd = 0
    WINDOW w AS (PARTITION BY delivery, vid, xway, dir, seg, pos ORDER BY time_s)
),
stops AS (
    SELECT delivery, next, vid, xway, dir, seg, pos, min(time_s) AS time1, max(time_s) AS time2
    FROM (
        SELECT *, sum(begins::INT) OVER (PARTITION BY delivery, vid, xway, dir, seg, pos ORDER BY time_s) AS stop_no
        FROM times
    )
    GROUP BY delivery, next, vid, xway, dir, seg, pos, stop_no
),
later AS (SELECT * EXCLUDE (next) FROM stops),
earlier AS (SELECT next AS delivery, * EXCLUDE (delivery, next) FROM stops WHERE next IS NOT NULL)
SELECT delivery, 'added' AS change_kind, * EXCLUDE (delivery) FROM (FROM later EXCEPT FROM earlier)
UNION ALL SELECT delivery, 'removed', * EXCLUDE (delivery) FROM (FROM earlier EXCEPT FROM later)
"""
