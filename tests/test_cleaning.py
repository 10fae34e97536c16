"""Tests for the output and idempotency of the cleaning and retention jobs."""

import random
from functools import partial
from pathlib import Path

import pytest

from milepost.jobs import cleaning, retention
from milepost.operators.cleaning import FIX_KEYS, KEPT, find_glitches, classify_reports
from milepost.plans import stretches
from milepost.rules import DAY_S
from milepost.sources.ledger import Ledger, Step
from tests.awkward_data import generate_edge_case_reports
from tests.support import (
    make_moving_reports,
    make_report,
    create_reports_df,
    rows,
    count_rows_read,
    make_stationary_reports,
)


def test_glitches_match_brute_force_for_dense_and_sparse_position_fixes(spark):
    rng = random.Random(12)
    fixes = {
        (
            n % 3,
            0,
            rng.randrange(-300, 1500, 30) + rng.randrange(2),
            rng.randrange(160_000),
        )
        for n in range(400)
    }
    fixes |= {(0, 0, 600, pos) for pos in range(30_000, 33_000, 20)}

    def are_consistent(a, b):
        return (
            a[:2] == b[:2]
            and 1 <= abs(a[2] - b[2]) <= 120
            and abs(a[3] - b[3]) <= 200 + 70 * abs(a[2] - b[2])
        )

    consistent_pairs = [(a, b) for a in fixes for b in fixes if are_consistent(a, b)]
    unmatched_fixes = fixes - {a for a, _ in consistent_pairs}
    expected = [
        fix
        for fix in unmatched_fixes
        if any(a[:2] == fix[:2] and a[2] < fix[2] < b[2] for a, b in consistent_pairs)
    ]
    reports = create_reports_df(
        spark, [make_report(time_s, vid, 50, pos) for vid, _, time_s, pos in fixes]
    )
    assert 20 < len(expected) < len(unmatched_fixes) and rows(
        find_glitches(reports), *FIX_KEYS
    ) == sorted(expected)


def test_classifies_reports_across_hour_and_batch_boundaries_in_four_shuffles(
    spark, monkeypatch
):
    monkeypatch.setattr(stretches, "ROWS_AT_ONCE", 4)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    fixes = [
        (3540, 1000),
        (3599, 90_000),
        (3600, 50_000),
        (3660, 1950),
        (3660, 2000),
        (3700, 120_000),
    ]
    reports = [
        make_report(time_s, vid, 50, pos) for vid in range(9) for time_s, pos in fixes
    ]
    classified_df = classify_reports(create_reports_df(session, reports))
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 4 and "Broadcast" not in plan
    outcomes = [outcome for _, outcome in rows(classified_df, "report_id", "outcome")]
    assert outcomes == [KEPT, "glitch", "glitch", "superseded", KEPT, KEPT] * 9


def test_cleaning_is_idempotent(spark, tmp_path):
    reports = create_reports_df(spark, generate_edge_case_reports(random.Random(13)))
    cleaning.clean_reports(reports, Ledger(spark, str(tmp_path)))
    files = set(tmp_path.rglob("*"))
    cleaning.clean_reports(reports, ledger := Ledger(spark, str(tmp_path)))
    assert set(tmp_path.rglob("*")) == files
    assert (
        ledger.read(cleaning.REJECTED_REPORTS)
        .drop("outcome")
        .exceptAll(reports)
        .isEmpty()
    )
    assert rows(
        classify_reports(ledger.read(cleaning.CLEAN_REPORTS))
        .select("outcome")
        .distinct()
    ) == [(KEPT,)]


def stored(spark, path, reports):
    create_reports_df(spark, reports).write.parquet(str(path))
    return spark.read.parquet(str(path))


def test_cleaning_scans_input_twice_and_rereads_only_rejected_rows(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path / "out"))
    for n_valid in (50, 60):
        reports = stored(
            spark,
            tmp_path / str(n_valid),
            [*make_moving_reports(1, 0, 0, 50, n_valid), make_report(0, 2, -1)],
        )
        run_cleaning = partial(cleaning.clean_reports, reports, ledger)
        n_precheck_rows = n_valid + 1 if ledger.notes else 0
        assert (
            count_rows_read(spark, run_cleaning)
            == n_precheck_rows + 2 * (n_valid + 1) + 1
        )
        valid_df = spark.read.parquet(*ledger.folders(cleaning.CLEAN_REPORTS))
        assert valid_df.dtypes == reports.dtypes and rows(valid_df) == rows(
            reports.where("vid = 1")
        )
        assert rows(ledger.read(cleaning.REJECTED_REPORTS), "vid", "outcome") == [
            (2, "out_of_range")
        ]


@pytest.mark.parametrize(
    "feed, outcomes",
    [
        ([], []),
        ([make_report(0, seg=None)], [KEPT]),
        (
            [make_report(None), make_report(0, None), make_report(0, spd=999)],
            ["missing", "missing", "out_of_range"],
        ),
        ([make_report(0), make_report(0)], ["superseded", KEPT]),
        ([make_report(0, report_id=7)] * 2, [KEPT] * 2),
        ([make_report(0, 1, report_id=7), make_report(0, 2, report_id=7)], [KEPT] * 4),
        ([make_report(0, report_id=None)], ["superseded"]),
    ],
    ids=["empty", "all_kept", "none_kept", "resent", "copied", "id_reused", "no_id"],
)
def test_edge_case_feed_overwrites_both_tables_and_rerun_is_noop(
    spark, tmp_path, feed, outcomes
):
    ledger = Ledger(spark, str(tmp_path / "out"))
    reports = stored(spark, tmp_path / "in", feed)
    cleaning.clean_reports(
        create_reports_df(spark, [make_report(0, 9), make_report(None, 9)]), ledger
    )
    cleaning.clean_reports(reports, ledger)
    assert [
        outcome
        for _, outcome in rows(
            cleaning.read_cleaning_outcomes(ledger), "report_id", "outcome"
        )
    ] == outcomes
    files = set(tmp_path.rglob("*"))
    cleaning.clean_reports(reports, Ledger(spark, ledger.path))
    assert set(tmp_path.rglob("*")) == files and not any(tmp_path.rglob("_draft-*"))


class TestRetention:
    @pytest.fixture
    def ledger(self, spark, tmp_path):
        old_reports = [
            make_report(0, 1, 50),
            make_report(0, 2, 95),
            *make_moving_reports(3, 0, 83_700, 80, 8),
            *make_stationary_reports(4, 3540, 4),
            *make_stationary_reports(5, 0, 3),
        ]
        ledger = Ledger(spark, str(tmp_path))
        for _ in range(2):
            retention.store_reports(
                create_reports_df(
                    spark,
                    [*old_reports, make_report(DAY_S + 3580, 1, 50), make_report(None)],
                ),
                ledger,
            )
        return ledger

    def test_purge_retains_only_recent_reports_and_evidence(
        self, spark, ledger, tmp_path
    ):
        assert retention.purge_reports(ledger, DAY_S) == []
        expected_counts = [
            ("accident", 2),
            ("average_speed", 8),
            ("recent", 3),
            ("speed", 1),
        ]
        assert (
            rows(retention.retained_reports(ledger).groupBy("kept_for").count())
            == expected_counts
        )
        files = sorted(map(str, tmp_path.rglob("*.parquet")))
        assert spark.read.parquet(*files).count() == 14
        retention.purge_reports(Ledger(spark, str(tmp_path)), DAY_S)
        assert sorted(map(str, tmp_path.rglob("*.parquet"))) == files

    def test_failed_purge_preserves_data_and_files_from_other_runs_are_listed_not_deleted(
        self, spark, ledger, monkeypatch
    ):
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(Step, "_save", lambda *_: 1 / 0)
            retention.purge_reports(ledger, DAY_S)
        reopened_ledger = Ledger(spark, ledger.path)
        assert reopened_ledger.read(retention.ARCHIVE).count() == 18
        (stale_path,) = retention.purge_reports(reopened_ledger, DAY_S)
        assert (
            Path(stale_path).exists()
            and reopened_ledger.read(retention.ARCHIVE).count() == 14
        )
