"""Queries that run the file jobs. Each restores the archived lines to files, runs its job and returns the output."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from milepost.jobs import report_files, sorted_export
from milepost.jobs.report_files import OutputSpec
from milepost.queries.terms import (
    COUNT_ALERTS_CTE,
    PARSED_REPORTS_CTE,
    SIGHTINGS_CTE,
    WINDOW_ALERTS_CTE,
)
from milepost.sources.files import restore_text_files
from milepost.sources.tables import read_table
from milepost.sources.workspace import work_folder


def _run_analysis(
    spark: SparkSession, data_dir: str, outputs: Sequence[OutputSpec]
) -> str:
    work_dir = work_folder(spark, "traffic-analysis")
    input_path = restore_text_files(
        read_table(spark, data_dir, "report_lines"), f"{work_dir}/input", "line_id"
    )
    report_files.analyse_report_files(spark, input_path, f"{work_dir}/output", outputs)
    return f"{work_dir}/output"


def _run_and_read_output(
    spark: SparkSession, data_dir: str, output: OutputSpec
) -> DataFrame:
    return output.read(spark, _run_analysis(spark, data_dir, [output]))


def traffic_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis, including both exports, and return speed fines, average-speed fines and accident alerts."""
    return report_files.read_findings(
        spark, _run_analysis(spark, data_dir, report_files.FULL_ANALYSIS)
    )


FINDINGS_SQL = f"""
WITH {PARSED_REPORTS_CTE}, {SIGHTINGS_CTE}, {COUNT_ALERTS_CTE}
SELECT 'speed' AS kind, vid, time_s AS time1, time_s AS time2 FROM reports WHERE spd > 90
UNION ALL SELECT 'average_speed', vid, time1, time2 FROM sightings WHERE crossed AND elapsed_s < 300
UNION ALL SELECT 'accident', vid, time1, time2 FROM count_alerts
"""


def speed_fines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report above 90 mph to CSV."""
    return _run_and_read_output(spark, data_dir, report_files.SPEED_FINES)


SPEEDING_REPORTS_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT * FROM reports WHERE spd > 90
"""


def speed_fine_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each speed fine as a line of text."""
    return _run_and_read_output(spark, data_dir, report_files.SPEED_FINE_TEXT)


FINE_LINES_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT printf('%d, %d, %d, %d, %d, %d', time_s, vid, xway, seg, dir, spd) AS fine_line FROM reports WHERE spd > 90
"""


def average_speed_fines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the average-speed fines for the control zone to CSV."""
    return _run_and_read_output(spark, data_dir, report_files.AVERAGE_SPEED_FINES)


AVERAGE_SPEED_FINES_SQL = f"""
WITH {PARSED_REPORTS_CTE}, {SIGHTINGS_CTE}
SELECT vid, time1, time2, elapsed_s FROM sightings WHERE crossed AND elapsed_s < 300
"""


def accident_alerts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count rule's accident alerts to CSV."""
    return _run_and_read_output(spark, data_dir, report_files.ACCIDENT_ALERTS)


ACCIDENT_ALERTS_SQL = f"""
WITH {PARSED_REPORTS_CTE}, {COUNT_ALERTS_CTE}
SELECT * FROM count_alerts
"""


def accident_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the window rule's accident alerts to CSV."""
    return _run_and_read_output(spark, data_dir, report_files.ACCIDENT_WINDOWS)


ACCIDENT_WINDOWS_SQL = f"""
WITH {PARSED_REPORTS_CTE}, {WINDOW_ALERTS_CTE}
SELECT * FROM window_alerts
"""


def stationary_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports of stationary vehicles to CSV."""
    return _run_and_read_output(spark, data_dir, report_files.STATIONARY_EXPORT)


STATIONARY_EXPORT_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT * FROM reports WHERE spd = 0
"""


def report_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every report to a cleaned, eight-column CSV."""
    return _run_and_read_output(spark, data_dir, report_files.REPORT_EXPORT)


REPORT_EXPORT_SQL = f"""
WITH {PARSED_REPORTS_CTE}
SELECT * FROM reports
"""


def sorted_export_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the archived CSV exports into a single export sorted by vehicle and time."""
    work_dir = work_folder(spark, "sorted-export")
    # Deduplicate lines that restarted uploads archived twice.
    input_path = restore_text_files(
        read_table(spark, data_dir, "export_lines").distinct(),
        f"{work_dir}/input",
        "line_no",
    )
    sorted_export.sort_exports(spark, input_path, f"{work_dir}/output")
    return sorted_export.read_sorted_export(spark, f"{work_dir}/output")


SORTED_EXPORT_SQL = r"""
WITH unquoted AS (
    SELECT [regexp_replace(cell, '^"(.*)"$', '\1') FOR cell IN string_split(line, ',')] AS cells
    FROM (SELECT DISTINCT * FROM export_lines)
),
records AS (
    SELECT [try_cast(cell AS INT) FOR cell IN cells] AS v FROM unquoted
    WHERE len(cells) = 8 AND list_bool_and([
        cell = '' OR (regexp_full_match(cell, '[+-]?[0-9]+') AND try_cast(cell AS INT) IS NOT NULL) FOR cell IN cells
    ])
)
SELECT row_number() OVER (ORDER BY v[2], v[1], v[3], v[4], v[5], v[6], v[7], v[8]) AS row_no, v[1] AS time_s,
       v[2] AS vid, v[3] AS spd, v[4] AS xway, v[5] AS lane, v[6] AS dir, v[7] AS seg, v[8] AS pos
FROM records
"""
