"""Tests that large micro-batches scale the task count, not the rows each task sorts or aggregates."""

from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import input_file_name, lit, spark_partition_id, xxhash64

from milepost.jobs import incremental
from milepost.session import SHUFFLE_PARTITIONS, held_setting
from milepost.sources.ledger import Table
from milepost.sources.workspace import materialize
from milepost.streaming import deliveries, traffic
from milepost.streaming.replay import PART, Replay
from tests import support

N_ROWS = 1_000_000
N_VEHICLES = 1000


@pytest.fixture
def large_batch(spark) -> Replay:
    """Return a single-part replay of 64 MB of synthetic data, with file splitting based on core count disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    noise_cols = (xxhash64("id", lit(n)).alias(f"noise{n}") for n in range(8))
    return Replay(
        session.range(N_ROWS, numPartitions=1).select(*noise_cols, lit(0).alias(PART))
    )


def task_numbers(rows):
    return rows.select(spark_partition_id().alias("task"))


def assert_no_task_skew(tasks_df):
    row_counts = [count for _, count in tasks_df.groupBy("task").count().collect()]
    assert sum(row_counts) == N_ROWS
    assert max(row_counts) < N_ROWS / 3


def test_file_sink_splits_large_batch_across_tasks(large_batch):
    assert_no_task_skew(large_batch.into_files(task_numbers))


def test_ledger_sink_splits_large_batch_across_tasks(large_batch):
    tasks_table = Table("tasks", "task int")
    assert_no_task_skew(
        large_batch.into_ledger(
            lambda step, batch_df: step.write(tasks_table, task_numbers(batch_df))
        ).read(tasks_table)
    )


def test_large_materialized_result_is_split_across_tasks(large_batch):
    tasks_table = Table("tasks", "task int")
    ledger = large_batch.into_ledger(
        lambda step, batch_df: step.write(
            tasks_table, task_numbers(materialize(batch_df))
        )
    )
    assert_no_task_skew(ledger.read(tasks_table))


@pytest.fixture
def heavy_traffic(spark) -> Replay:
    """Return a single-part replay of synthetic reports, padded to 20 MB, in a session with one shuffle partition.

    Each vehicle is on a separate highway, reports from segments 52 to 56 at 30 mph, and sends every report 60 times.
    """
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "1")
    reports_df = session.range(N_VEHICLES * 5 * 60, numPartitions=2).selectExpr(
        *(
            "id AS report_id",
            "1 AS delivery",
            "int(id % 5 * 30) AS time_s",
            "id div 300 AS vid",
            "30 AS spd",
        ),
        *(
            "id div 300 AS xway",
            "1 AS lane",
            "0 AS dir",
            "int(52 + id % 5) AS seg",
            "int((52 + id % 5) * 1609) AS pos",
        ),
        *(f"xxhash64(id, {n}) AS noise{n}" for n in range(8)),
        f"0 AS {PART}",
    )
    return Replay(reports_df, ends_at=traffic.report_time())


def assert_written_by_several_tasks(result_df, expected_count):
    row_counts = [
        count
        for _, count in result_df.select(input_file_name().alias("file"))
        .groupBy("file")
        .count()
        .collect()
    ]
    assert sum(row_counts) == expected_count
    assert max(row_counts) < expected_count / 2


def test_slow_segments_scales_state_partitions_for_large_batch(heavy_traffic):
    slow_segments_df = heavy_traffic.into_files(traffic.slow_segments)
    assert_written_by_several_tasks(slow_segments_df, N_VEHICLES * 5 * 4)
    assert set(
        support.rows(slow_segments_df, "n_reports", "n_stationary", "avg_spd")
    ) == {(60, 0, 30.0)}
    assert slow_segments_df.sparkSession.conf.get(SHUFFLE_PARTITIONS) == "1"


def test_crossing_fines_scales_state_partitions_for_large_batch(heavy_traffic):
    fines_df = heavy_traffic.into_files(traffic.crossing_fines)
    assert_written_by_several_tasks(fines_df, N_VEHICLES)
    assert support.rows(fines_df) == [
        (vid, vid, 0, 0, 120, 120) for vid in range(N_VEHICLES)
    ]


def test_window_aggregation_splits_large_delivery_across_tasks(spark):
    session, n_vehicles = spark.newSession(), 800_000
    session.conf.set(SHUFFLE_PARTITIONS, "1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    ids_df = session.range(n_vehicles).select(
        xxhash64("id").alias("vid"), xxhash64("id", "id").alias("report_id")
    )
    reports_df = ids_df.withColumns(
        {
            name: lit(0)
            for name in ("delivery", "time_s", "xway", "lane", "dir", "seg", "pos")
        }
    )
    replay = Replay(
        reports_df.withColumns({"spd": lit(30), PART: lit(0)}),
        ends_at=traffic.report_time(),
    )
    sums_df = replay.into_ledger(deliveries.update_window_sums).read(
        deliveries.CLOSED_WINDOWS
    )
    assert_written_by_several_tasks(sums_df, 4 * n_vehicles)
    counts = support.rows(sums_df.groupBy("window_start", "speed_sum").count())
    assert counts == [(start_s, 30.0, n_vehicles) for start_s in (-90, -60, -30, 0)]


def test_overlapping_config_overrides_restore_original_value(spark):
    session = spark.newSession()
    session.conf.set(SHUFFLE_PARTITIONS, "1")
    with ExitStack() as first_override:
        first_override.enter_context(held_setting(session, SHUFFLE_PARTITIONS, "2"))
        with held_setting(session, SHUFFLE_PARTITIONS, "3"):
            first_override.close()
            assert session.conf.get(SHUFFLE_PARTITIONS) == "3"
    assert session.conf.get(SHUFFLE_PARTITIONS) == "1"


@pytest.fixture
def three_fleets(spark) -> Replay:
    """Return a replay of two synthetic reports each for 60 stationary vehicles whose IDs span three table partitions.

    AQE partition coalescing is disabled so that shuffles produce multiple tasks, as they would for a large fleet.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    vids = (fleet * 2**20 + n for fleet in range(3) for n in range(20))
    reports_df = support.create_reports_df(
        session,
        (
            report
            for vid in vids
            for report in support.make_stationary_reports(vid, 0, 2)
        ),
    )
    return Replay(reports_df.withColumn(PART, lit(0)))


def list_file_partitions(ledger, table_name):
    return sorted(
        file.parent.name
        for file in Path(urlparse(ledger.path).path, table_name).rglob("*.parquet")
    )


def test_positions_are_written_by_one_task_per_partition(three_fleets):
    ledger = three_fleets.into_ledger(incremental.update_positions)
    assert list_file_partitions(ledger, "positions") == ["part=0", "part=1", "part=2"]
    assert support.rows(ledger.read(incremental.POSITIONS), "time_s") == [(30,)] * 60


def test_count_window_state_is_written_by_one_task_per_partition(three_fleets):
    ledger = three_fleets.into_ledger(deliveries.update_count_windows)
    assert list_file_partitions(ledger, "recent_reports") == [
        "part=0",
        "part=1",
        "part=2",
    ]
    windows = support.rows(
        ledger.read(deliveries.COUNT_WINDOWS), "time1", "time2", "n_reports"
    )
    assert windows == [(0, 0, 1)] * 60 + [(0, 30, 2)] * 60
