"""Tests for accident alerts, vehicle stops and incident clustering."""

import pytest

from milepost.operators import accidents, impact, stops
from milepost.rules import AccidentRule
from tests.support import (
    make_report,
    create_reports_df,
    rows,
    make_seven_stop_reports,
    make_stationary_reports,
)

PARAMETRIZE_ACCIDENT_RULES = pytest.mark.parametrize(
    "alerts", [accidents.accident_alerts, accidents.accident_windows]
)


@PARAMETRIZE_ACCIDENT_RULES
def test_four_reports_at_same_position_raise_alert(spark, alerts):
    reports = (
        make_stationary_reports(1, 0, 3)
        + make_stationary_reports(2, 0, 4)
        + make_stationary_reports(3, 0, 5) * 2
    )
    reports += [make_report(t, 4) for t in (0, 30, 60, 150)]
    reports += make_stationary_reports(5, 0, 3) + [make_report(90, 5, pos=1001)]
    reports += [
        make_report(0, 6),
        make_report(30, 7),
        make_report(60, 6),
        make_report(90, 7),
    ]
    assert rows(alerts(create_reports_df(spark, reports)), "vid", "time1", "time2") == [
        (2, 0, 90),
        (3, 0, 90),
        (3, 30, 120),
    ]


@PARAMETRIZE_ACCIDENT_RULES
def test_stop_with_n_reports_raises_n_minus_three_alerts(spark, alerts):
    alert_counts = rows(
        alerts(create_reports_df(spark, make_seven_stop_reports()))
        .groupBy("vid")
        .count()
    )
    assert alert_counts == [
        (0, 18),
        (2, 15),
        (15, 17),
        (6660, 15),
        (15302, 19),
        (40199, 17),
    ]


@PARAMETRIZE_ACCIDENT_RULES
def test_accident_rule_is_configurable(spark, alerts):
    reports = create_reports_df(spark, [make_report(t) for t in (-7, 0, 7, 14, 30)])
    assert rows(
        alerts(reports, AccidentRule(n_reports=3, interval_s=7)), "time1", "time2"
    ) == [(-7, 7), (0, 14)]


def test_report_at_different_position_breaks_run_only_if_sorted_within_it(spark):
    extra_reports = {
        1: (0, 999),
        2: (0, 1001),
        3: (45, 999),
        4: (60, 1001),
        5: (90, 999),
        6: (90, 1001),
    }
    reports = [
        report
        for vid, (t, pos) in extra_reports.items()
        for report in [
            *make_stationary_reports(vid, 0, 4),
            make_report(t, vid, pos=pos),
        ]
    ]
    assert rows(
        accidents.accident_alerts(create_reports_df(spark, reports)), "vid"
    ) == [(1,), (6,)]


def test_count_and_window_rules_differ_on_moving_reports_and_clock_drift(spark):
    reports = (
        make_stationary_reports(1, 0, 4)
        + [make_report(45, 1, spd=5)]
        + [make_report(t, 2) for t in (0, 30, 60, 91)]
        + make_stationary_reports(3, 0, 4)
    )
    comparison_df = accidents.compare_rules(create_reports_df(spark, reports))
    assert rows(comparison_df, "vid", "by_count", "by_window") == [
        (1, True, False),
        (2, False, True),
        (3, True, True),
    ]


def test_missing_report_splits_stop(spark):
    stops_df = stops.vehicle_stops(
        create_reports_df(
            spark, make_stationary_reports(1, 0, 4) + make_stationary_reports(1, 150, 3)
        )
    )
    assert rows(stops_df, "time1", "time2", "n_times", "is_accident") == [
        (0, 90, 4, True),
        (150, 210, 3, False),
    ]


def test_collisions_require_same_position_and_overlapping_time_ranges(spark):
    reports = (
        make_stationary_reports(3, 0, 4)
        + make_stationary_reports(1, 0, 4)
        + make_stationary_reports(2, 90, 4)
        + make_stationary_reports(4, 181, 4)
        + make_stationary_reports(5, 0, 4, pos=1001)
    )
    pairs = stops.find_collision_pairs(
        stops.find_accidents(create_reports_df(spark, reports))
    )
    overlaps = rows(pairs, "vid_a", "vid_b", "overlap_start", "overlap_end")
    assert overlaps == [(1, 2, 90, 90), (1, 3, 0, 90), (2, 3, 90, 90)]


def test_incident_clustering_is_transitive_over_long_chains(spark):
    chained_reports = [
        report
        for n in range(400)
        for report in make_stationary_reports(n, 90 * n, 4, pos=500 * n)
    ]
    isolated_reports = make_stationary_reports(999, 0, 4, pos=-501)
    incidents = stops.cluster_incidents(
        stops.find_accidents(
            create_reports_df(spark, chained_reports + isolated_reports)
        )
    )
    assert rows(incidents, "first_pos", "end_s", "n_accidents") == [
        (-501, 90, 1),
        (0, 36_000, 400),
    ]


def test_warning_references_nearest_detected_accident_of_another_vehicle(spark):
    accident_reports = make_stationary_reports(
        1, 0, 8, pos=9000
    ) + make_stationary_reports(2, 0, 8, pos=9500)
    passing_vehicles = [
        (89, 5, 8000),
        (90, 5, 955),
        (90, 6, 954),
        (210, 1, 8000),
        (211, 5, 8000),
        (100, 5, 9501),
    ]
    reports = create_reports_df(
        spark,
        accident_reports
        + [make_report(t, vid, 50, pos) for t, vid, pos in passing_vehicles],
    )
    warnings = impact.accident_warnings(stops.find_accidents(reports), reports)
    assert rows(warnings, "time_s", "vid", "accident_vid", "distance_m") == [
        (90, 5, 1, 8045),
        (210, 1, 2, 1500),
    ]


def test_last_movement_lookback_is_unbounded(spark):
    history = [
        make_report(-(10**6), 1, 99),
        make_report(-(10**6), 1, 40),
        make_report(-300, 2, 91),
        make_report(-30, 2, 20),
        make_report(0, 3, 95),
    ]
    reports = create_reports_df(
        spark,
        history
        + make_stationary_reports(1, 0, 4)
        + make_stationary_reports(2, 0, 4)
        + make_stationary_reports(3, 0, 4),
    )
    enriched_df = impact.with_last_movement(stops.find_accidents(reports), reports)
    assert rows(enriched_df, "vid", "last_time", "last_spd", "was_speeding") == [
        (1, -(10**6), 40, False),
        (2, -30, 20, True),
        (3, None, None, False),
    ]
