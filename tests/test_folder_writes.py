"""Verify that partitioned writes do not buffer a task's entire input."""

import time
from contextlib import ExitStack
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, when

from milepost.jobs import ingest
from milepost.queries import streams
from milepost.session import default_settings
from milepost.sources.ledger import Ledger, Table
from milepost.streaming import replay


def make_reports_requiring_early_write(spark, output_dir: Path):
    """Return a single-partition DataFrame of reports alternating between two event hours.

    The source times out unless an output file is created before its input is exhausted.
    """

    def generate_batches(_):
        for _ in range(5):
            yield pa.record_batch(
                {"time_s": [0, 3600] * 10_000, "delivery": [1, 2] * 10_000}
            )
        deadline = time.monotonic() + 20
        while not any(output_dir.rglob("*.parquet")):
            if time.monotonic() > deadline:
                raise TimeoutError("all rows were held back")
            time.sleep(0.1)

    return spark.range(1, numPartitions=1).mapInArrow(
        generate_batches, "time_s bigint, delivery bigint"
    )


def test_archive_writes_partitions_without_buffering(spark, tmp_path):
    ingest.archive_by_event_hour(
        make_reports_requiring_early_write(spark, tmp_path / "reports"), str(tmp_path)
    )
    hourly_counts = (
        spark.read.parquet(str(tmp_path / "reports")).groupBy("event_hour").count()
    )
    assert dict(hourly_counts.collect()) == {0: 50_000, 1: 50_000}


def test_replay_writes_partitions_without_buffering(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "work_folder", lambda *_: str(tmp_path))
    replay.Replay(
        make_reports_requiring_early_write(spark, tmp_path).withColumnRenamed(
            "delivery", replay.PART
        )
    )
    partition_counts = (
        spark.read.parquet(str(tmp_path / "waiting")).groupBy(replay.PART).count()
    )
    assert dict(partition_counts.collect()) == {1: 50_000, 2: 50_000}


def test_replay_avoids_sort_when_concurrent_write_finishes_before_save(
    spark, tmp_path, monkeypatch
):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    monkeypatch.setattr(replay, "work_folder", lambda *_: str(tmp_path))
    with ExitStack() as concurrent_write:
        concurrent_write.enter_context(
            default_settings(spark, {max_writers_key: "32"}, exclusive=False)
        )

        def save_after_concurrent_write(*args, **kwargs):
            concurrent_write.close()
            original_save(*args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "save", save_after_concurrent_write)
        replay.Replay(
            make_reports_requiring_early_write(spark, tmp_path).withColumnRenamed(
                "delivery", replay.PART
            )
        )
    assert spark.read.parquet(str(tmp_path / "waiting")).count() == 100_000
    assert spark.conf.get(max_writers_key, None) is None


def test_step_routes_reports_without_buffering(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    tables = [Table(name, "time_s bigint") for name in ("early", "late")]
    target_table_col = when(col("time_s") == 0, "early").otherwise("late")
    with ledger.step() as step:
        step.route(
            make_reports_requiring_early_write(spark, tmp_path),
            target_table_col,
            tables,
        )
    counts = [
        dict(ledger.read(table).groupBy("time_s").count().collect()) for table in tables
    ]
    assert counts == [{0: 50_000}, {3600: 50_000}]


def test_step_writes_table_partitions_without_buffering(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    hourly_table = Table("hours", "time_s bigint", partition="time_s div 3600")
    with ledger.step() as step:
        step.write(hourly_table, make_reports_requiring_early_write(spark, tmp_path))
    counts = [
        dict(ledger.entries(hourly_table, {hour}).groupBy("time_s").count().collect())
        for hour in (0, 1)
    ]
    assert counts == [{0: 50_000}, {3600: 50_000}]


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_accident_alerts,
        streams.stream_count_windows,
        streams.stream_crossing_fines,
        streams.stream_late_reports,
        streams.stream_silent_vehicles,
        streams.stream_slow_segments,
        streams.stream_speed_fines,
        streams.stream_stop_warnings,
        streams.stream_vehicle_positions,
        streams.stream_window_speed_sum,
    ],
)
def test_replayed_query_writes_partitions_without_sorting(
    spark, sample_dir, monkeypatch, query
):
    monkeypatch.setattr(replay, "write_by_folder", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        query(spark, sample_dir)
