"""Test boundary conditions for instantaneous-speed and average-speed fines."""

import pytest

from milepost.operators import speeding, zones
from milepost.rules import Zone
from milepost.schemas import TABLE_SCHEMAS
from tests.support import (
    make_moving_reports,
    make_report,
    create_reports_df,
    rows,
    table,
)

# Maps each vehicle ID to the (time, position) of its two reports.
CROSSINGS = {
    1: [(0, 83668), (299, 91712)],  # just over the speed limit
    2: [(0, 83668), (300, 91712)],  # exactly the minimum legal time
    3: [(0, 91712), (240, 83668)],  # westbound
    4: [(0, 83668), (180, 90103)],  # never reaches the last segment
    5: [
        (0, 84400),
        (270, 91200),
    ],  # 56 mph, but reported well inside the zone boundaries
    6: [(0, 84400), (0, 91200)],  # same timestamp in both end segments
}


@pytest.fixture(scope="module")
def crossings(spark):
    return create_reports_df(
        spark,
        [
            make_report(t, vid, 60, pos)
            for vid, endpoints in CROSSINGS.items()
            for t, pos in endpoints
        ],
    )


def test_speed_equal_to_limit_is_not_fined(spark):
    reports = create_reports_df(
        spark, [make_report(30, 7, spd, 83668, xway=1) for spd in (89, 90, 91, 91)]
    )
    assert (
        rows(speeding.fine_lines(speeding.speed_fines(reports)))
        == [("30, 7, 1, 52, 0, 91",)] * 2
    )
    assert speeding.speed_fines(reports, limit_mph=89).count() == 3


def test_zone_segment_bounds_are_inclusive(spark):
    reports = create_reports_df(
        spark, [make_report(0, seg=seg) for seg in (51, 52, 56, 57)]
    )
    assert rows(zones.filter_zone_reports(reports), "seg") == [(52,), (56,)]


def test_zone_derives_extent_and_min_legal_time_from_segments_and_limit():
    assert (Zone().start_m, Zone().end_m, Zone().min_legal_s) == (83668, 91713, 300)
    assert Zone(10, 12, 45).min_legal_s == 240


@pytest.mark.parametrize("arguments", [(56, 52, 60), (52, 52, 60), (52, 56, 0)])
def test_invalid_zone_raises_value_error(arguments):
    with pytest.raises(ValueError):
        Zone(*arguments)


def test_nominal_rule_fines_crossings_below_min_legal_time(crossings):
    assert rows(zones.average_speed_fines(crossings), "vid", "elapsed_s") == [
        (1, 299),
        (3, 240),
        (5, 270),
        (6, 0),
    ]
    assert rows(zones.average_speed_fines(crossings, Zone(52, 55, 70)), "vid") == [(4,)]


def test_measured_rule_does_not_fine_legal_speed_over_observed_distance(crossings):
    fines = dict(rows(zones.measured_speed_fines(crossings), "vid", "avg_mph"))
    assert fines == {
        1: pytest.approx(60.19, abs=0.01),
        3: pytest.approx(74.99, abs=0.01),
        6: None,
    }
    assert rows(zones.disputed_fines(crossings), "vid", "fined_by") == [(5, "nominal")]


def test_repeated_crossings_are_fined_only_when_evaluated_separately(spark):
    reports = create_reports_df(
        spark,
        make_moving_reports(1, 0, 83700, 80, 8)
        + make_moving_reports(1, 3500, 83700, 80, 8),
    )
    assert zones.average_speed_fines(reports).isEmpty()
    assert rows(zones.crossing_fines(reports), "time1", "time2") == [
        (0, 210),
        (3500, 3710),
    ]


def test_zones_are_evaluated_independently_and_invalid_zones_are_skipped(spark):
    valid_zones = [(1, 52, 56, None, 60), (2, 52, 56, 0, 60), (3, 52, 56, 1, 60)]
    invalid_zones = [(4, 56, 52, 0, 60), (5, 53, 54, 0, None)]
    control_zones = table(
        spark, valid_zones + invalid_zones, TABLE_SCHEMAS["control_zones"]
    )
    fines = zones.multi_zone_fines(
        create_reports_df(spark, make_moving_reports(1, 0, 83700, 80, 8)), control_zones
    )
    assert rows(fines, "zone_id", "min_legal_s") == [(1, 300.0), (2, 300.0)]


def test_interpolation_recovers_constant_speed_in_both_directions(spark):
    reports = create_reports_df(
        spark,
        make_moving_reports(1, 3400, 82000, 58, 16)
        + make_moving_reports(2, -100, 93000, 72, 16, dir=1),
    )
    speeds = dict(rows(zones.interpolated_zone_speeds(reports), "vid", "avg_mph"))
    assert speeds == pytest.approx({1: 58, 2: 72}, abs=0.02)


def test_speeding_episode_ends_on_legal_speed_or_long_reporting_gap(spark):
    speeds = {0: 95, 30: 99, 60: 90, 90: 91, 210: 92, 331: 93}
    episodes = speeding.speeding_episodes(
        create_reports_df(spark, [make_report(t, spd=spd) for t, spd in speeds.items()])
    )
    assert rows(episodes, "time1", "time2", "top_spd") == [
        (0, 30, 99),
        (90, 210, 92),
        (331, 331, 93),
    ]
