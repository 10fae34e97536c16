"""Tests for splitting shared vehicle ids into tracks, using vehicles whose true ids have been masked."""

import pytest
from pyspark.sql.functions import col, lit

from milepost.jobs.backtest import run_backtest
from milepost.operators import accidents, shared_ids, zones
from milepost.queries import tracks
from milepost.queries.accidents import attributed_accident_alerts
from milepost.queries.zones import attributed_crossing_fines
from milepost.sources.tables import read_complete_reports
from tests.awkward_data import write_tables
from tests.support import (
    make_moving_reports,
    make_report,
    create_reports_df,
    rows,
    make_stationary_reports,
)


def test_recovers_vehicle_tracks_from_masked_ids(spark, sample_dir):
    masked_reports = (
        read_complete_reports(spark, sample_dir)
        .where("vid != 0")
        .withColumns({"truth": col("vid"), "vid": lit(0)})
    )
    result = (
        shared_ids.split_shared_tracks(masked_reports)
        .toPandas()
        .sort_values(["truth", "time_s"])
    )
    purity = result.groupby(["track_id", "truth"]).size().groupby(
        "track_id"
    ).max().sum() / len(result)
    is_true_link = (result.truth == result.truth.shift()) & (
        result.time_s.diff() <= 120
    )
    assert purity > 0.99
    assert (result.track_id == result.track_id.shift())[is_true_link].mean() > 0.99


def test_splitting_tolerates_overtaking_missing_reports_and_clock_errors(spark):
    slow = make_moving_reports(0, 0, 3000, 45, 20)
    fast = make_moving_reports(0, 0, 0, 80, 20)
    del slow[5:7]
    fast[12]["time_s"] += 2
    reports = create_reports_df(
        spark, slow + fast + [fast[3]] + make_moving_reports(7, 0, 0, 60, 5)
    )
    track_counts = (
        shared_ids.split_shared_tracks(reports)
        .groupBy("vid", "is_shared", "track_id", "spd")
        .count()
    )
    assert rows(track_counts) == [
        (0, True, 1, 45, 18),
        (0, True, 19, 80, 21),
        (7, False, 0, 60, 5),
    ]


def test_clearly_shared_id_is_split_without_impossible_movement_search(
    spark, monkeypatch
):
    searched_vids = set()
    original_search = shared_ids.impossible_movements

    def search_spy(reports):
        searched_vids.update(rows(reports, "vid"))
        return original_search(reports)

    monkeypatch.setattr(shared_ids, "impossible_movements", search_spy)
    on_two_highways = make_moving_reports(0, 3450, 0, 60, 10) + make_moving_reports(
        0, 3457, 0, 60, 10, xway=1
    )
    changes_highway = make_moving_reports(1, 3450, 0, 60, 5) + make_moving_reports(
        1, 3600, 0, 60, 5, xway=1
    )
    split_tracks = shared_ids.split_shared_tracks(
        create_reports_df(spark, on_two_highways + changes_highway)
    )
    track_counts = split_tracks.groupBy("vid", "is_shared", "track_id").count()
    assert rows(track_counts) == [
        (0, True, 1, 10),
        (0, True, 11, 10),
        (1, False, 0, 10),
    ]
    assert searched_vids == {(1,)}


def test_every_complete_report_is_assigned_to_one_track(spark, data_dir):
    split_tracks = tracks.split_shared_tracks(spark, str(data_dir))
    reports = read_complete_reports(spark, str(data_dir))
    assert rows(split_tracks.where("track_id IS NOT NULL"), *reports.columns) == rows(
        reports
    )


def stored(output_dir, reports):
    reports_with_ids = [
        report | {"report_id": report_id}
        for report_id, report in enumerate([*reports, make_report(None)], 1)
    ]
    return str(write_tables(output_dir, position_reports=reports_with_ids))


def test_fines_are_attributed_to_speeding_vehicle(spark, tmp_path):
    # Two compliant vehicles at opposite ends of the zone, then a speeder sharing its id with a compliant convoy.
    opposite_ends = make_moving_reports(0, 0, 82_500, 50, 4) + make_moving_reports(
        0, 7, 90_500, 50, 4
    )
    convoy = [
        report
        for start_s in (1003, 1211, 1419)
        for report in make_moving_reports(0, start_s, 83_000, 50, 15)
    ]
    data_dir = stored(
        tmp_path, opposite_ends + convoy + make_moving_reports(0, 1200, 83_700, 80, 8)
    )
    assert rows(
        zones.crossing_fines(read_complete_reports(spark, data_dir)), "time1", "time2"
    ) == [(7, 90)]
    assert rows(attributed_crossing_fines(spark, data_dir), "time1", "time2") == [
        (1200, 1410)
    ]


def test_minimal_evidence_splits_id_and_glitches_do_not_affect_fines(spark):
    two_cars = make_moving_reports(0, 0, 83_700, 50, 2) + make_moving_reports(
        0, 7, 90_500, 50, 2
    )
    speeder = make_moving_reports(1, 0, 80_500, 80, 14)
    compliant = make_moving_reports(2, 0, 83_700, 50, 5)
    for report in (speeder[1], speeder[5], speeder[8]):
        report.update(
            make_report(report["time_s"], 1, 80, 100 * report["time_s"] + 2000)
        )
    jumps_to_zone_end = [
        make_report(75, 2, 50, 91_000),
        *make_moving_reports(3, 0, 83_700, 50, 2),
        make_report(60, 3, 50, 91_000),
    ]
    split_tracks = shared_ids.split_shared_tracks(
        create_reports_df(spark, two_cars + speeder + compliant + jumps_to_zone_end)
    )
    assert rows(split_tracks.where("vid = 0"), "track_id") == [(1,), (1,), (3,), (3,)]
    assert (
        rows(split_tracks.where("vid = 1"), "is_shared", "is_glitch")
        == [(False, False)] * 11 + [(False, True)] * 3
    )
    assert rows(shared_ids.track_fines(split_tracks), "vid", "time1", "time2") == [
        (1, 90, 300)
    ]


@pytest.mark.parametrize("name, least_found", [("sample", 100), ("empty", 0)])
def test_backtest_recovers_nearly_all_fines_with_ids_masked(
    spark, data_dirs, tmp_path, name, least_found
):
    reports = read_complete_reports(spark, str(data_dirs[name]))
    result = run_backtest(reports, str(tmp_path))
    known_fines = rows(result.fines.where("n_known = 1"), "vid", "xway", "dir", "time1")
    assert known_fines == rows(
        zones.crossing_fines(reports), "vid", "xway", "dir", "time1"
    )
    assert (
        result.n_found >= least_found
        and f"{result.n_found} found" in (tmp_path / "summary.txt").read_text()
    )
    assert max(result.n_missed, result.n_false) <= 0.02 * result.n_found


def test_alerts_are_attributed_to_crashed_vehicles(spark, tmp_path):
    first_vehicle = make_moving_reports(0, 0, 0, 60, 5) + make_stationary_reports(
        0, 150, 4, pos=3800
    )
    second_vehicle = make_moving_reports(
        0, 11, 50_000, 60, 5
    ) + make_stationary_reports(0, 161, 4, pos=53_700)
    data_dir = stored(tmp_path, first_vehicle + second_vehicle)
    assert accidents.accident_alerts(read_complete_reports(spark, data_dir)).isEmpty()
    assert rows(attributed_accident_alerts(spark, data_dir), "track_id", "time1") == [
        (1, 150),
        (10, 161),
    ]
