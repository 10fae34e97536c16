"""Verify that ledger steps are atomic and idempotent."""

import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from milepost.functions.road import is_complete
from milepost.jobs import incremental
from milepost.operators import accidents, stops, tracks, zones
from milepost.sources import ledger as ledger_module
from milepost.sources.ledger import Ledger, Table
from milepost.sources.storage import Storage
from tests.awkward_data import generate_edge_case_reports
from tests.support import (
    make_report,
    create_reports_df,
    rows,
    make_stationary_reports,
    table,
)

SCHEMA = "key int, n bigint"
LOG = Table("log", SCHEMA)
LATEST = Table("latest", SCHEMA, snapshot=True)
TOTALS = Table(
    "totals",
    SCHEMA,
    merge=lambda changes: changes.groupBy("key").agg(F.sum("n").alias("n")),
)


def write_everywhere(step, changes):
    for target in (LOG, LATEST, TOTALS):
        step.write(target, changes)
    step.notes["last"] = step.id


def test_failed_step_is_not_committed_and_can_be_retried(spark, tmp_path):
    def write_and_fail(step, changes):
        write_everywhere(step, changes)
        raise RuntimeError("lost the cluster")

    Ledger(spark, str(tmp_path)).apply(
        1, table(spark, [(1, 1)], SCHEMA), write_everywhere
    )
    with pytest.raises(RuntimeError):
        Ledger(spark, str(tmp_path)).apply(
            2, table(spark, [(1, 99)], SCHEMA), write_and_fail
        )

    reopened = Ledger(spark, str(tmp_path))
    assert (reopened.step_ids, reopened.notes, rows(reopened.read(LOG))) == (
        [1],
        {"last": 1},
        [(1, 1)],
    )
    assert reopened.apply(2, table(spark, [(1, 2)], SCHEMA), write_everywhere)
    assert not reopened.apply(2, table(spark, [(1, 2)], SCHEMA), write_everywhere)
    assert [rows(reopened.read(target)) for target in (LOG, LATEST, TOTALS)] == [
        [(1, 1), (1, 2)],
        [(1, 2)],
        [(1, 3)],
    ]


def test_compaction_preserves_table_contents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ledger_module, "MAX_UNMERGED_FOLDERS", 2)
    for step_id in range(6):
        ledger = Ledger(spark, str(tmp_path))
        ledger.apply(
            step_id,
            table(spark, [(step_id % 2, step_id)], SCHEMA),
            lambda step, changes: step.write(TOTALS, changes),
        )
        assert len(ledger.folders(TOTALS)) <= 2
    assert rows(ledger.read(TOTALS)) == [(0, 6), (1, 9)]
    ledger.compact(TOTALS)
    assert rows(spark.read.parquet(*ledger.folders(TOTALS))) == [(0, 6), (1, 9)]
    assert Ledger(spark, str(tmp_path)).step_ids == list(range(6))


def test_step_reads_and_rewrites_only_affected_partitions(spark, tmp_path, monkeypatch):
    totals = Table("totals", SCHEMA, merge=TOTALS.merge, partition="key div 10")
    scanned_files = set()

    def update_totals(step, changes):
        scanned_files.update(
            incremental.read_rows_for_keys(
                step, totals, changes.select("key")
            ).inputFiles()
        )
        step.write(totals, changes)
        step.write(LOG, changes)

    ledger = Ledger(spark, str(tmp_path))
    ledger.apply(0, table(spark, [(1, 5), (11, 1)], SCHEMA), update_totals)
    unaffected_dirs = ledger.folders(totals, {0})
    for step_id in range(1, 34):
        ledger.apply(step_id, table(spark, [(11, 1)], SCHEMA), update_totals)
    assert scanned_files and all("/part=1/" in file for file in scanned_files)
    assert list(map(str, tmp_path.glob("totals/*/part=0"))) == unaffected_dirs

    opened_paths = []
    original_read_text = Storage.read_text
    monkeypatch.setattr(
        Storage,
        "read_text",
        lambda storage, path: opened_paths.append(path)
        or original_read_text(storage, path),
    )
    reopened = Ledger(spark, str(tmp_path))
    assert len(opened_paths) == 3 and reopened.step_ids == list(range(34))
    assert len(reopened.folders(totals)) <= 1 + ledger_module.MAX_UNMERGED_FOLDERS
    assert (
        rows(reopened.read(totals)) == [(1, 5), (11, 34)]
        and reopened.read(LOG).count() == 35
    )


def test_writer_deletes_only_its_own_superseded_folders_after_grace_period(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger_module, "READER_GRACE_STEPS", 1)
    folders = []
    for step_ids in ([0], [1, 2, 3]):
        ledger = Ledger(spark, str(tmp_path))
        for step_id in step_ids:
            ledger.apply(
                step_id,
                table(spark, [(1, 1)], SCHEMA),
                lambda step, changes: step.write(LATEST, changes),
            )
            folders += ledger.folders(LATEST)
    assert [Path(folder).exists() for folder in folders] == [True, False, True, True]


def test_stale_writer_fails_on_commit_conflict(spark, tmp_path):
    active_writer = Ledger(spark, str(tmp_path))
    stale_writer = Ledger(spark, str(tmp_path))
    active_writer.apply(1, table(spark, [(1, 1)], SCHEMA), write_everywhere)
    with pytest.raises(FileExistsError):
        stale_writer.apply(2, table(spark, [(1, 2)], SCHEMA), write_everywhere)


@pytest.mark.parametrize(
    "update, stored, at_once",
    [
        (
            incremental.update_report_store,
            incremental.REPORT_STORE,
            tracks.current_reports,
        ),
        (
            incremental.update_zone_fines,
            incremental.ZONE_FINES,
            zones.average_speed_fines,
        ),
        (
            incremental.update_stops,
            incremental.STOPS,
            lambda df: stops.vehicle_stops(df).select(*stops.STOP_FIELDS),
        ),
        (
            incremental.update_accident_alerts,
            incremental.ACCIDENT_ALERTS,
            accidents.accident_alerts,
        ),
    ],
    ids=["reports", "zone_fines", "stops", "alerts"],
)
def test_out_of_order_deliveries_match_batch_result_after_restart(
    spark, tmp_path, monkeypatch, update, stored, at_once
):
    monkeypatch.setattr(ledger_module, "MAX_UNMERGED_FOLDERS", 2)
    monkeypatch.setattr(incremental, "SMALL_TABLE_BYTES", 0)
    rng = random.Random(8)
    reports = create_reports_df(
        spark,
        [
            report | {"delivery": rng.randrange(4)}
            for report in generate_edge_case_reports(rng)
        ],
    )
    assert incremental.apply_deliveries(
        reports.where("delivery > 1"), Ledger(spark, str(tmp_path)), update
    ) == [2, 3]
    assert incremental.apply_deliveries(
        reports, Ledger(spark, str(tmp_path)), update
    ) == [0, 1]
    expected = at_once(reports.where(is_complete()))
    assert rows(Ledger(spark, str(tmp_path)).read(stored), *expected.columns) == rows(
        expected
    )


def test_report_store_quarantines_reports_with_nulls(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    reports = create_reports_df(
        spark, [make_report(0), make_report(0, spd=None), make_report(None)]
    )
    incremental.apply_deliveries(reports, ledger, incremental.update_report_store)
    assert rows(ledger.read(incremental.REPORT_STORE), "report_id") == [(1,)]
    assert rows(ledger.read(incremental.INCOMPLETE_REPORTS), "report_id") == [
        (2,),
        (3,),
    ]


def test_change_log_records_issued_amended_and_withdrawn_fine(spark, tmp_path):
    observations = [
        (1, 0, 52),
        (2, 200, 56),
        (3, 100, 54),
        (4, 230, 56),
        (5, 300, 56),
        (6, 330, 56),
    ]
    reports = create_reports_df(
        spark,
        [
            make_report(t, seg=seg, delivery=delivery)
            for delivery, t, seg in observations
        ],
    )
    ledger = Ledger(spark, str(tmp_path))
    incremental.apply_deliveries(reports, ledger, incremental.update_zone_fines)
    change_log = rows(
        ledger.read(incremental.ZONE_FINE_LOG), "delivery", "change_kind", "elapsed_s"
    )
    assert change_log == [
        (2, "issued", 200),
        (4, "amended", 230),
        (5, "withdrawn", 300),
    ]


def test_late_report_merges_two_stops(spark, tmp_path):
    reports = (
        make_stationary_reports(1, 0, 2)
        + make_stationary_reports(1, 90, 2)
        + [make_report(60, delivery=2), make_report(45, delivery=3)]
    )
    ledger = Ledger(spark, str(tmp_path))
    incremental.apply_deliveries(
        create_reports_df(spark, reports), ledger, incremental.update_stops
    )
    assert rows(
        ledger.read(incremental.STOP_LOG), "delivery", "change_kind", "time1", "time2"
    ) == [
        (1, "added", 0, 30),
        (1, "added", 90, 120),
        (2, "added", 0, 120),
        (2, "removed", 0, 30),
        (2, "removed", 90, 120),
    ]
