"""Tests that larger deliveries and stores increase task count rather than task size. All reports are synthetic."""

import pytest

from milepost.jobs import incremental
from milepost.jobs.incremental import INCOMPLETE_REPORTS, REPORT_STORE
from milepost.session import SHUFFLE_PARTITIONS
from milepost.sources.ledger import Ledger, Step
from tests.support import make_report, create_reports_df, rows, collect_stage_metrics

N_REPORTS = 800_000
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


@pytest.fixture
def session(spark):
    """Return a session that uses one shuffle partition and does not add partitions just for parallelism."""
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "1")
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    return session


def assert_merged_in_several_tasks(stages):
    merge_stages = [
        stage
        for stage in stages
        if N_REPORTS in (stage.shuffleWriteRecords(), stage.shuffleReadRecords())
    ]
    assert [stage.numTasks() >= 3 for stage in merge_stages] == [True, True]


def test_large_upsert_and_compaction_use_multiple_tasks(session, tmp_path):
    session.range(N_REPORTS, numPartitions=8).selectExpr(
        *(f"xxhash64(id, '{name}') AS {name}" for name in ("report_id", "vid", "xway")),
        *(
            f"1 AS {name}"
            for name in ("delivery", "time_s", "spd", "lane", "dir", "seg", "pos")
        ),
    ).write.parquet(str(tmp_path / "in"))
    reports = session.read.parquet(str(tmp_path / "in"))
    ledger = Ledger(session, str(tmp_path / "out"))
    assert_merged_in_several_tasks(
        collect_stage_metrics(
            session,
            lambda: incremental.apply_deliveries(
                reports, ledger, incremental.update_report_store
            ),
        )
    )
    assert_merged_in_several_tasks(
        collect_stage_metrics(session, lambda: ledger.compact(REPORT_STORE))
    )
    assert ledger.read(REPORT_STORE).count() == N_REPORTS


def test_upsert_keeps_smaller_partition_sizes_and_restores_config_on_failure(
    session, tmp_path, monkeypatch
):
    def get_settings():
        return [
            session.conf.get(key, None)
            for key in (
                SHUFFLE_PARTITIONS,
                MAX_PARTITION_BYTES_KEY,
                ADVISORY_PARTITION_SIZE_KEY,
            )
        ]

    def raise_with_settings(*_):
        raise RuntimeError(*get_settings())

    session.conf.set(SHUFFLE_PARTITIONS, "50")
    session.conf.set(MAX_PARTITION_BYTES_KEY, "1k")
    monkeypatch.setattr(Step, "write", raise_with_settings)
    with pytest.raises(RuntimeError) as exc_info:
        Ledger(session, str(tmp_path)).apply(
            1,
            create_reports_df(session, [make_report(0)]),
            incremental.update_report_store,
        )
    assert exc_info.value.args[:2] == ("50", "1024")
    assert get_settings() == ["50", "1k", None]


def test_upsert_handles_duplicates_late_versions_and_deliveries_without_complete_reports(
    session, tmp_path
):
    duplicates = [make_report(0, spd=10, report_id=5)] * 3 + [
        make_report(0, spd=10, report_id=5, delivery=2)
    ]
    late_versions = [
        make_report(0, spd=20, report_id=4, delivery=2),
        make_report(-1, spd=30, report_id=6, delivery=2),
    ]
    incomplete = [
        make_report(None, report_id=7, delivery=3),
        make_report(0, None, report_id=8, delivery=3),
    ]
    reports = create_reports_df(session, duplicates + late_versions + incomplete)
    ledger = Ledger(session, str(tmp_path))
    for input_df, expected_deliveries in (
        (reports.limit(0), []),
        (reports, [1, 2, 3]),
        (reports, []),
    ):
        assert (
            incremental.apply_deliveries(
                input_df, ledger, incremental.update_report_store
            )
            == expected_deliveries
        )
        ledger.compact(REPORT_STORE)
    assert rows(ledger.read(REPORT_STORE), "report_id", "time_s", "spd") == [
        (5, 0, 10),
        (6, -1, 30),
    ]
    assert rows(ledger.read(INCOMPLETE_REPORTS), "report_id") == [(7,), (8,)]
