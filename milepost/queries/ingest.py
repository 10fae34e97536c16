"""Queries that validate, parse and load the feed."""

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import ingest, retention
from milepost.operators.parsing import parse_reports
from milepost.queries.terms import LINE_CELLS_CTE, REPORTS_CTE, STOPS_CTE
from milepost.queries.zones import CROSSING_FINES_SQL
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_table, read_text_table
from milepost.sources.workspace import work_folder

_REPORT_PROJECTION = """cells[1] AS time_s, cells[2] AS vid, cells[3] AS spd, cells[4] AS xway,
       cells[5] AS lane, cells[6] AS dir, cells[7] AS seg, cells[8] AS pos"""


def parsed_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a typed report."""
    return parse_reports(read_text_table(spark, data_dir, "report_lines"), "line_id")


PARSED_REPORTS_SQL = f"""
WITH {LINE_CELLS_CTE}
SELECT line_id, {_REPORT_PROJECTION} FROM line_cells WHERE is_report
"""


def rejected_report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines and return each with its rejection reason."""
    lines = read_text_table(spark, data_dir, "report_lines")
    return ingest.quarantine_bad_lines(lines, work_folder(spark, "quarantine"))


REJECTED_LINES_SQL = f"""
WITH {LINE_CELLS_CTE}
SELECT line_id, file_name, line,
       CASE WHEN coalesce(line, '') = '' THEN 'empty' WHEN cell_no IS NULL THEN 'too_few_cells'
            WHEN regexp_full_match(split_part(line, ',', cell_no), '[+-]?[0-9]+') THEN 'out_of_range'
            ELSE 'not_integer' END AS reason,
       cell_no
FROM (SELECT *, if(len(cells) = 8, list_position(cells, NULL), NULL)::INT AS cell_no FROM line_cells)
WHERE NOT is_report
"""

_LONG_RECORDS_CTE = """
long_records AS (
    SELECT line_id, [
        CASE WHEN regexp_full_match(cell, '[+-]?[0-9]+') THEN try_cast(cell AS BIGINT) END
        FOR cell IN string_split(rtrim(line, ','), ',')
    ] AS cells
    FROM report_lines WHERE list_count(cells) = len(cells)
)"""


def parse_long_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines with any number of fields into arrays of 64-bit integers."""
    lines = read_text_table(spark, data_dir, "report_lines")
    return ingest.ingest_long_records(lines, work_folder(spark, "quarantine"))


LONG_RECORDS_SQL = f"""
WITH {_LONG_RECORDS_CTE}
SELECT line_id, len(cells)::INT AS n_cells, cells FROM long_records
"""


def bind_long_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse lines into position reports with 64-bit fields."""
    lines = read_text_table(spark, data_dir, "report_lines")
    return ingest.ingest_long_reports(lines, work_folder(spark, "quarantine"))


LONG_REPORTS_SQL = f"""
WITH {_LONG_RECORDS_CTE}
SELECT line_id, {_REPORT_PROJECTION} FROM long_records WHERE len(cells) >= 8
"""


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the files with no malformed lines and return a per-file load summary."""
    ledger = Ledger(spark, work_folder(spark, "file-load"))
    ingest.load_clean_files(read_text_table(spark, data_dir, "report_lines"), ledger)
    return ingest.load_summary(ledger)


FILE_LOAD_SUMMARY_SQL = f"""
WITH {LINE_CELLS_CTE}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (NOT is_report) AS n_bad,
       min(line_id) FILTER (NOT is_report) AS first_bad_line_id, if(n_bad = 0, n_lines, 0) AS n_loaded
FROM line_cells GROUP BY file_name
"""


def event_time_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the reports partitioned by event hour and return them with their event timestamps."""
    archive_dir = work_folder(spark, "event-time-archive")
    ingest.archive_by_event_hour(
        read_table(spark, data_dir, "position_reports"), archive_dir
    )
    return ingest.read_archive(spark, archive_dir).select(
        "report_id", "vid", "time_s", "event_ms", "event_time", "event_hour"
    )


EVENT_TIME_ARCHIVE_SQL = """
SELECT report_id, vid, time_s, time_s::BIGINT * 1000 AS event_ms, make_timestamp(event_ms * 1000) AS event_time,
       floor(time_s / 3600)::INT AS event_hour
FROM position_reports WHERE time_s IS NOT NULL
"""


def report_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge the archive and return the remaining reports, each with its retention reason."""
    ledger = Ledger(spark, work_folder(spark, "retention"))
    retention.store_reports(read_table(spark, data_dir, "position_reports"), ledger)
    retention.purge_reports(ledger)
    return retention.retained_reports(ledger)


RETAINED_REPORTS_SQL = f"""
WITH {REPORTS_CTE}, {STOPS_CTE}, fines AS ({CROSSING_FINES_SQL})
SELECT * FROM (SELECT *, CASE
    WHEN time_s >= (SELECT max(time_s)::BIGINT FROM position_reports) - 604800 THEN 'recent'
    WHEN report_id IN (SELECT report_id FROM reports WHERE spd > 90) THEN 'speed'
    WHEN report_id IN (
        SELECT report_id FROM reports JOIN accidents USING (vid, xway, dir, seg, pos)
        WHERE spd = 0 AND time_s BETWEEN time1 AND time2) THEN 'accident'
    WHEN report_id IN (
        SELECT report_id FROM reports JOIN fines USING (vid, xway, dir)
        WHERE seg BETWEEN 52 AND 56 AND time_s BETWEEN time1 AND time2) THEN 'average_speed' END AS kept_for
FROM position_reports) WHERE kept_for IS NOT NULL
"""
