"""Tests that every query with a reference SQL statement returns exactly the same result as that statement."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from milepost.queries import (
    accidents,
    files,
    incremental,
    ingest,
    quality,
    segments,
    speeding,
    streams,
    tracks,
    words,
    zones,
)
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    files.traffic_analysis_job: files.FINDINGS_SQL,
    files.speed_fines_job: files.SPEEDING_REPORTS_SQL,
    files.speed_fine_text_job: files.FINE_LINES_SQL,
    files.average_speed_fines_job: files.AVERAGE_SPEED_FINES_SQL,
    files.accident_alerts_job: files.ACCIDENT_ALERTS_SQL,
    files.accident_windows_job: files.ACCIDENT_WINDOWS_SQL,
    files.stationary_export_job: files.STATIONARY_EXPORT_SQL,
    files.report_export_job: files.REPORT_EXPORT_SQL,
    files.sorted_export_job: files.SORTED_EXPORT_SQL,
    ingest.parsed_reports: ingest.PARSED_REPORTS_SQL,
    ingest.rejected_report_lines: ingest.REJECTED_LINES_SQL,
    ingest.parse_long_records: ingest.LONG_RECORDS_SQL,
    ingest.bind_long_reports: ingest.LONG_REPORTS_SQL,
    ingest.strict_file_load: ingest.FILE_LOAD_SUMMARY_SQL,
    ingest.event_time_archive: ingest.EVENT_TIME_ARCHIVE_SQL,
    ingest.report_retention_job: ingest.RETAINED_REPORTS_SQL,
    speeding.speed_fines: speeding.SPEED_FINES_SQL,
    speeding.speeding_episodes: speeding.SPEEDING_EPISODES_SQL,
    speeding.top_speeders: speeding.TOP_SPEEDERS_SQL,
    speeding.speeding_rollup: speeding.SPEEDING_ROLLUP_SQL,
    speeding.speed_limit_what_if: speeding.SPEED_LIMIT_WHAT_IF_SQL,
    speeding.vehicle_offence_summary: speeding.VEHICLE_OFFENCE_SUMMARY_SQL,
    zones.control_zone_reports: zones.CONTROL_ZONE_REPORTS_SQL,
    zones.zone_crossers: zones.ZONE_CROSSERS_SQL,
    zones.zone_elapsed: zones.ZONE_ELAPSED_SQL,
    zones.average_speed_fines: zones.AVERAGE_SPEED_FINES_SQL,
    zones.measured_speed_fines: zones.MEASURED_SPEED_FINES_SQL,
    zones.disputed_zone_fines: zones.DISPUTED_ZONE_FINES_SQL,
    zones.average_speed_evidence: zones.AVERAGE_SPEED_EVIDENCE_SQL,
    zones.crossing_fines: zones.CROSSING_FINES_SQL,
    zones.multi_zone_fines: zones.MULTI_ZONE_FINES_SQL,
    zones.interpolated_zone_speeds: zones.INTERPOLATED_ZONE_SPEEDS_SQL,
    accidents.stationary_reports: accidents.STATIONARY_REPORTS_SQL,
    accidents.accident_alerts: accidents.ACCIDENT_ALERTS_SQL,
    accidents.accident_windows: accidents.ACCIDENT_WINDOWS_SQL,
    accidents.accident_rule_comparison: accidents.ACCIDENT_RULE_COMPARISON_SQL,
    accidents.vehicle_stops: accidents.VEHICLE_STOPS_SQL,
    accidents.collision_pairs: accidents.COLLISION_PAIRS_SQL,
    accidents.incident_clusters: accidents.INCIDENT_CLUSTERS_SQL,
    accidents.accident_hotspots: accidents.ACCIDENT_HOTSPOTS_SQL,
    accidents.accident_warnings: accidents.ACCIDENT_WARNINGS_SQL,
    accidents.accident_slowdown: accidents.ACCIDENT_SLOWDOWN_SQL,
    accidents.speed_before_accident: accidents.SPEED_BEFORE_ACCIDENT_SQL,
    tracks.vehicle_trips: tracks.VEHICLE_TRIPS_SQL,
    tracks.origin_destination_counts: tracks.ORIGIN_DESTINATION_COUNTS_SQL,
    tracks.resampled_tracks: tracks.RESAMPLED_TRACKS_SQL,
    tracks.window_speed_sum: tracks.WINDOW_SPEED_SUM_SQL,
    tracks.stationary_count_windows: tracks.STATIONARY_COUNT_WINDOWS_SQL,
    segments.segment_minute_traffic: segments.SEGMENT_MINUTE_TRAFFIC_SQL,
    segments.segment_travel_times: segments.SEGMENT_TRAVEL_TIMES_SQL,
    segments.segment_manoeuvres: segments.SEGMENT_MANOEUVRES_SQL,
    segments.congestion_regions: segments.CONGESTION_REGIONS_SQL,
    segments.corridor_travel_times: segments.CORRIDOR_TRAVEL_TIMES_SQL,
    quality.report_quality_audit: quality.REPORT_QUALITY_AUDIT_SQL,
    quality.resent_reports: quality.RESENT_REPORTS_SQL,
    quality.out_of_order_reports: quality.OUT_OF_ORDER_REPORTS_SQL,
    quality.lateness_what_if: quality.LATENESS_WHAT_IF_SQL,
    quality.reporting_cadence: quality.REPORTING_CADENCE_SQL,
    quality.impossible_movements: quality.IMPOSSIBLE_MOVEMENTS_SQL,
    quality.report_cleaning_job: quality.CLEANING_OUTCOMES_SQL,
    incremental.report_store_upsert: incremental.CURRENT_REPORTS_SQL,
    incremental.incremental_zone_fines: incremental.ZONE_FINE_LOG_SQL,
    incremental.incremental_stop_table: incremental.STOP_LOG_SQL,
    streams.stream_traffic_analysis_job: files.FINDINGS_SQL,
    streams.stream_window_analysis_job: streams.WINDOW_TOTALS_SQL,
    streams.stream_speed_fines: speeding.SPEED_FINES_SQL,
    streams.stream_accident_alerts: accidents.ACCIDENT_ALERTS_SQL,
    streams.stream_accident_windows: accidents.ACCIDENT_WINDOWS_SQL,
    streams.stream_crossing_fines: zones.CROSSING_FINES_SQL,
    streams.stream_distinct_reports: streams.DISTINCT_REPORTS_SQL,
    streams.stream_slow_segments: streams.SLOW_SEGMENTS_SQL,
    streams.stream_silent_vehicles: streams.SILENT_VEHICLES_SQL,
    streams.stream_stop_warnings: streams.STOP_WARNINGS_SQL,
    streams.stream_vehicle_positions: streams.LATEST_POSITIONS_SQL,
    streams.stream_count_windows: streams.ARRIVAL_COUNT_WINDOWS_SQL,
    streams.stream_late_reports: streams.LATE_REPORTS_SQL,
    streams.stream_window_speed_sum: streams.CLOSED_WINDOW_SUMS_SQL,
    words.line_words: words.LINE_WORDS_SQL,
    words.word_count_job: words.WORD_COUNTS_SQL,
    words.running_word_count: words.RUNNING_WORD_COUNT_SQL,
    words.unicode_word_count: words.UNICODE_WORD_COUNT_SQL,
    words.stream_word_count_job: words.WORD_COUNTS_SQL,
    words.stream_running_word_count: words.WORD_UPDATES_SQL,
    words.stream_word_log_job: words.UPDATE_LINES_SQL,
    words.stream_top_words: words.TOP_WORDS_SQL,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dirs) -> Iterator[dict[tuple, Future]]:
    """Map each selected case to its future. Cases run concurrently, as one small query cannot saturate the cores."""

    def run_query(query, data_dir):
        return query(spark.newSession(), str(data_dir)).toArrow()

    selected_params = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    cases = [
        (params["query"], data_dirs[params["data_dir"]]) for params in selected_params
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {case: pool.submit(run_query, *case) for case in cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(query, data_dir, data_dirs, results):
    expected = run_sql(SQL_BY_QUERY[query], data_dir)
    assert (
        expected.num_rows > 0 or data_dir == data_dirs["empty"]
    ), "the data does not exercise this query"
    assert_same_table(results[query, data_dir].result(), expected)
