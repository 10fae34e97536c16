"""Streaming traffic jobs, run on a replay of the stored reports. Each query returns its job's output.

Reports are replayed in arrival order. For jobs with a watermark, the few that exceed the allowed lateness are
replayed earlier so that none is dropped. A job that is equivalent to a batch query shares its SQL.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from milepost.jobs import incremental
from milepost.queries.terms import LINE_CELLS_CTE, REPORTS_CTE, WINDOWED_REPORTS_CTE
from milepost.sources.files import sanitise_line
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_table, read_text_table
from milepost.streaming import (
    deliveries,
    report_files,
    resends,
    stop_warnings,
    traffic,
    window_analysis,
)
from milepost.streaming.replay import (
    PART,
    Replay,
    assign_replay_parts,
    assign_parts_within_watermark,
)


def _replay_by_event_time(spark: SparkSession, data_dir: str) -> Replay:
    reports = read_table(spark, data_dir, "position_reports")
    parts = assign_parts_within_watermark(
        reports, col("report_id"), col("time_s"), traffic.LATENESS_S
    )
    return Replay(parts, ends_at=traffic.report_time())


def _replay_by_arrival(spark: SparkSession, data_dir: str) -> Replay:
    return Replay(
        assign_replay_parts(
            read_table(spark, data_dir, "position_reports"), col("report_id")
        )
    )


def _replay_by_delivery(spark: SparkSession, data_dir: str) -> Replay:
    reports = read_table(spark, data_dir, "position_reports")
    return Replay(
        reports.withColumn(PART, col("delivery")), ends_at=traffic.report_time()
    )


def stream_traffic_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw report files through a watched directory and return the final findings."""
    lines = assign_replay_parts(
        read_text_table(spark, data_dir, "report_lines"), col("line_id")
    )
    replay = Replay(lines.select(sanitise_line(), PART), file_format="text")
    replay.play(
        report_files.watch_report_files(spark, replay.feed.path, replay.output_dir)
    )
    return report_files.read_current_findings(spark, replay.output_dir)


def stream_window_analysis_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all raw report files and return sliding-window totals per vehicle, split into on-time and late."""
    lines = assign_replay_parts(
        read_table(spark, data_dir, "report_lines"), col("line_id")
    )
    replay = Replay(
        lines.orderBy(PART, "line_id").select(sanitise_line(), PART), file_format="text"
    )
    replay.play(
        window_analysis.watch_windows(spark, replay.feed.path, replay.output_dir)
    )
    ledger = Ledger(spark, replay.output_dir)
    window_analysis.close_all_windows(ledger)
    return window_analysis.read_window_totals(ledger)


WINDOW_TOTALS_SQL = f"""
WITH {LINE_CELLS_CTE},
reports AS (
    SELECT cells, cells[1] AS time_s, cells[2] AS vid, cells[3] AS spd, cells[4:4] || cells[6:8] AS place,
           max(cells[1]) OVER (ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark_s
    FROM line_cells WHERE is_report
), {WINDOWED_REPORTS_CTE}
SELECT vid, window_start, is_late, count(*) AS n_reports, max(time_s) AS last_time, sum(spd)::DOUBLE AS speed_sum,
       NOT is_late AND count(DISTINCT cells) = 4 AND bool_and(spd = 0) AND count(DISTINCT place) = 1 AS is_accident
FROM (SELECT *, coalesce(watermark_s > window_start + 119, false) AS is_late FROM windowed)
GROUP BY vid, window_start, is_late
"""


def stream_speed_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append speed fines to a CSV sink as reports arrive."""
    return _replay_by_arrival(spark, data_dir).into_files(traffic.speed_fines, "csv")


def stream_accident_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents on an out-of-order stream using the count-based rule."""
    return _replay_by_event_time(spark, data_dir).into_files(traffic.accident_alerts)


def stream_accident_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accidents on a stream using the sliding-window rule."""
    return _replay_by_event_time(spark, data_dir).into_files(traffic.accident_windows)


def stream_crossing_fines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average-speed fines per zone crossing on a stream."""
    return _replay_by_event_time(spark, data_dir).into_files(traffic.crossing_fines)


def stream_distinct_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream."""
    return (
        _replay_by_arrival(spark, data_dir)
        .through(resends.start_deduplication)
        .read(resends.DISTINCT_REPORTS)
    )


DISTINCT_REPORTS_SQL = f"""
WITH {REPORTS_CTE}
SELECT DISTINCT * EXCLUDE (report_id, delivery) FROM reports
"""


def stream_slow_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find congested segments in 120 s windows that slide by 30 s."""
    return _replay_by_event_time(spark, data_dir).into_files(traffic.slow_segments)


SLOW_SEGMENTS_SQL = f"""
WITH {REPORTS_CTE}, {WINDOWED_REPORTS_CTE}
SELECT xway, dir, seg, window_start, count(*) AS n_reports, count(*) FILTER (spd = 0) AS n_stationary,
       avg(spd) AS avg_spd
FROM windowed GROUP BY ALL HAVING n_reports >= 4 AND avg_spd < 40
"""


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles that stopped reporting for over two minutes without exiting the highway."""
    return _replay_by_event_time(spark, data_dir).into_files(traffic.silent_vehicles)


SILENT_VEHICLES_SQL = f"""
WITH {REPORTS_CTE}
SELECT vid, time_s, spd, xway, dir, seg, pos
FROM (SELECT * FROM reports QUALIFY report_id = max(report_id) OVER (PARTITION BY vid, time_s))
QUALIFY lane != 4
    AND coalesce(lead(time_s) OVER (PARTITION BY vid ORDER BY time_s), max(time_s) OVER ())::BIGINT - time_s > 120
"""


def stream_stop_warnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit warnings for fast vehicles that have a stopped vehicle up to a mile ahead."""
    return (
        _replay_by_event_time(spark, data_dir)
        .into_ledger(stop_warnings.update_stop_warnings)
        .read(stop_warnings.STOP_WARNINGS)
    )


STOP_WARNINGS_SQL = f"""
WITH {REPORTS_CTE},
stopped AS (SELECT *, time_s + unnest(range(30)) AS current_at FROM reports WHERE spd = 0)
SELECT f.report_id, s.report_id AS stopped_report_id, f.vid, s.vid AS stopped_vid, f.time_s,
       abs(s.pos::BIGINT - f.pos)::INT AS distance_m
FROM reports f JOIN stopped s ON f.xway = s.xway AND f.dir = s.dir AND f.time_s = s.current_at
WHERE f.spd > 60 AND f.vid != s.vid AND (s.pos::BIGINT - f.pos) * if(f.dir = 0, 1, -1) BETWEEN 0 AND 1609
"""


def stream_vehicle_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's latest position from the positions table after the replay."""
    ledger = _replay_by_arrival(spark, data_dir).into_ledger(
        incremental.update_positions
    )
    return ledger.read(incremental.POSITIONS)


LATEST_POSITIONS_SQL = f"""
WITH {REPORTS_CTE}
SELECT DISTINCT ON (vid) * EXCLUDE (delivery) FROM reports ORDER BY time_s DESC, report_id DESC
"""


def stream_count_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a count window of a vehicle's last four stationary reports each time one arrives."""
    return (
        _replay_by_arrival(spark, data_dir)
        .into_ledger(deliveries.update_count_windows)
        .read(deliveries.COUNT_WINDOWS)
    )


ARRIVAL_COUNT_WINDOWS_SQL = f"""
WITH {REPORTS_CTE}
SELECT report_id, vid, min(time_s) OVER w AS time1, max(time_s) OVER w AS time2, (count(*) OVER w)::INT AS n_reports
FROM reports WHERE spd = 0 WINDOW w AS (PARTITION BY vid ORDER BY report_id ROWS 3 PRECEDING)
"""

_WATERMARKS_CTE = """
watermarks AS (
    SELECT delivery, max(max(time_s)) OVER w AS watermark_s FROM reports GROUP BY delivery
    WINDOW w AS (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)"""


def stream_late_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the side output of reports that arrived behind their delivery's watermark."""
    late_reports = (
        _replay_by_delivery(spark, data_dir)
        .into_ledger(deliveries.route_late_reports)
        .read(deliveries.LATE_REPORTS)
    )
    return late_reports.select(
        "report_id", "delivery", "vid", "time_s", "watermark_s", "behind_s"
    )


LATE_REPORTS_SQL = f"""
WITH {REPORTS_CTE}, {_WATERMARKS_CTE}
SELECT report_id, delivery, vid, time_s, watermark_s, watermark_s::BIGINT - time_s AS behind_s
FROM reports JOIN watermarks USING (delivery) WHERE time_s < watermark_s
"""


def stream_window_speed_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each vehicle's speeds per sliding window. Windows closed by the watermark drop late reports."""
    ledger = _replay_by_delivery(spark, data_dir).into_ledger(
        deliveries.update_window_sums
    )
    return ledger.read(deliveries.CLOSED_WINDOWS).drop("n_reports")


CLOSED_WINDOW_SUMS_SQL = f"""
WITH {REPORTS_CTE}, {WINDOWED_REPORTS_CTE}, {_WATERMARKS_CTE}
SELECT vid, window_start, max(time_s) AS last_time, sum(spd)::DOUBLE AS speed_sum
FROM windowed JOIN watermarks USING (delivery) WHERE watermark_s IS NULL OR window_start + 120 > watermark_s
GROUP BY ALL
"""
