"""Tests for streaming jobs covering restarts between input parts, late data and reprocessing of uncommitted batches."""

import random
import shutil
from collections import Counter
from datetime import datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from milepost.jobs import incremental
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.ledger import Ledger
from milepost.streaming import (
    deliveries,
    report_files,
    resends,
    stop_warnings,
    traffic,
    words,
)
from milepost.streaming.feed import Feed
from milepost.streaming.intake import WatermarkedInput
from milepost.streaming.replay import PART, assign_parts_within_watermark
from milepost.streaming.sinks import append_to_files, apply_batches
from tests.support import (
    as_line,
    make_moving_reports,
    delete_last_commit,
    make_report,
    create_reports_df,
    rows,
    make_seven_stop_reports,
    make_stationary_reports,
    table,
    write_lines,
)


@pytest.fixture(scope="module")
def spark(spark):
    """Use two shuffle partitions: enough to exercise partitioned state, and faster to restart than eight."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(autouse=True)
def stored_tables_count_as_large(monkeypatch):
    monkeypatch.setattr(incremental, "SMALL_TABLE_BYTES", 0)


class StreamingJobRunner:
    """Run a streaming job on a feed, restarting it for each part and stopping once all available data is processed."""

    def __init__(
        self, spark, folder: Path, start, feed_table: str = "position_reports"
    ):
        self.spark = spark
        self.output = str(folder / "output")
        self._start = start
        self.feed = Feed(
            spark, str(folder / "feed"), TABLE_SCHEMAS[feed_table]
        ).create()
        self._n_sent = 0

    def catch_up(self):
        query = self._start(self.feed.stream(), self.output)
        assert query.awaitTermination(300)
        return query

    def send(self, reports):
        self.feed.publish(
            create_reports_df(self.spark, reports, first_id=self._n_sent + 1).coalesce(
                1
            )
        )
        self._n_sent += len(reports)
        return self.catch_up()

    def send_lines(self, lines, sent_at=None):
        records = [
            (line_id, sent_at, line)
            for line_id, line in enumerate(lines, self._n_sent + 1)
        ]
        self.feed.publish(table(self.spark, records, self.feed.schema).coalesce(1))
        self._n_sent += len(lines)
        return self.catch_up()

    def end(self, last_time_s):
        self.feed.end(last_time_s)
        self.catch_up()

    def written(self, *columns):
        return rows(self.spark.read.parquet(self.output), *columns)

    def stored(self, ledger_table, *columns):
        return rows(Ledger(self.spark, self.output).read(ledger_table), *columns)


def make_append_job(transform, file_format="parquet", **options):
    return lambda stream_df, output_path: append_to_files(
        transform(stream_df, **options), output_path, file_format, available_now=True
    )


def make_update_job(update_fn):
    return lambda stream_df, output_path: apply_batches(
        stream_df,
        Ledger(stream_df.sparkSession, output_path),
        update_fn,
        available_now=True,
    )


def make_ledger_job(start, **options):
    return lambda stream_df, output_path: start(
        stream_df,
        Ledger(stream_df.sparkSession, output_path),
        available_now=True,
        **options,
    )


def test_replay_keeps_out_of_order_reports_within_watermark(spark):
    delays_s = {520: 60, 530: 400}
    reports_df = create_reports_df(
        spark,
        [
            make_report(report_id - delays_s.get(report_id, 0))
            for report_id in range(1000)
        ],
        first_id=0,
    )
    part_by_report_id = dict(
        rows(
            assign_parts_within_watermark(
                reports_df, col("report_id"), col("time_s"), 100, 2
            ),
            "report_id",
            PART,
        )
    )
    assert [part_by_report_id[report_id] for report_id in (470, 520, 530, 540)] == [
        0,
        1,
        0,
        1,
    ]


def test_speed_fines_are_written_exactly_once(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_append_job(traffic.speed_fines, "csv")
    )
    runner.send(
        [
            make_report(0, spd=91),
            make_report(0, spd=90),
            make_report(0, spd=95, lane=None),
        ]
    )
    delete_last_commit(runner.output)
    runner.send([make_report(0, spd=91)])
    assert rows(spark.read.csv(runner.output), "_c0") == [("1",), ("4",)]


@pytest.mark.parametrize("lateness_s, old_corrections", [(None, [(0, 2)]), (100, [])])
def test_duplicates_are_dropped_regardless_of_lateness(
    spark, tmp_path, lateness_s, old_corrections
):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        make_ledger_job(resends.start_deduplication, lateness_s=lateness_s),
    )
    runner.send([make_report(0), make_report(0), make_report(10**7)])
    delete_last_commit(runner.output)
    runner.send(
        [
            make_report(0, delivery=2),
            make_report(0, lane=2),
            make_report(10**7),
            make_report(10**7, lane=2),
        ]
    )
    assert runner.stored(resends.DISTINCT_REPORTS, "time_s", "lane") == [
        (0, 1),
        *old_corrections,
        (10**7, 1),
        (10**7, 2),
    ]


def test_moving_vehicles_invalidate_accident_windows_without_per_vehicle_state_rows(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark, tmp_path, make_append_job(traffic.accident_windows)
    )
    query = runner.send([make_report(45, vid, spd=50) for vid in range(1, 5000)])
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        < 500
    )
    runner.send(make_stationary_reports(0, 0, 4) + make_stationary_reports(1, 0, 6))
    runner.end(150)
    assert runner.written("vid", "window_start") == [(0, 0), (1, 60)]


@pytest.mark.parametrize("alerts", [traffic.accident_alerts, traffic.accident_windows])
class TestAccidentAlerts:
    def test_out_of_order_duplicates_yield_unique_alerts_across_restarts(
        self, spark, tmp_path, alerts
    ):
        shuffled_reports = random.Random(9).sample(make_seven_stop_reports() * 2, 240)
        runner = StreamingJobRunner(
            spark, tmp_path, make_append_job(alerts, lateness_s=1020)
        )
        runner.send(shuffled_reports[:100])
        runner.send(shuffled_reports[100:])
        runner.end(1420)
        delete_last_commit(runner.output)
        runner.catch_up()
        assert len(runner.written()) == len(set(runner.written())) == 101

    def test_moving_traffic_advances_watermark_to_emit_time_zero_alert(
        self, spark, tmp_path, alerts
    ):
        runner = StreamingJobRunner(
            spark, tmp_path, make_append_job(alerts, lateness_s=0)
        )
        runner.send(make_stationary_reports(1, 0, 4) + [make_report(200, 2, spd=50)])
        assert runner.written("vid", "time1", "time2") == [(1, 0, 90)]


def test_late_reports_are_routed_to_side_output_and_counted(spark, tmp_path):
    feed = Feed(spark, str(tmp_path / "feed"), TABLE_SCHEMAS["position_reports"])
    output_path = str(tmp_path / "output")
    for reports in (
        [make_report(1000, spd=70, xway=9)],
        [make_report(time_s, vid) for time_s in (900, 500) for vid in range(4)],
    ):
        feed.publish(create_reports_df(spark, reports).coalesce(1))
    feed.end(1000)
    watermarked_input = WatermarkedInput(
        spark, output_path, feed.schema, traffic.report_time(), 100
    )
    watermarked_input.run(
        feed.stream(batch_bytes=1),
        lambda on_time_df: append_to_files(
            traffic.slow_segments(on_time_df, lateness_s=100), output_path
        ),
        catch_up=True,
    )
    assert (
        watermarked_input.n_late == 4
        and rows(watermarked_input.late_rows(), "time_s") == [(500,)] * 4
    )
    assert rows(spark.read.parquet(output_path), "window_start", "n_reports") == [
        (810, 4),
        (840, 4),
        (870, 4),
        (900, 4),
    ]


def test_crossing_session_spans_restart_and_gap_of_exactly_two_minutes(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_append_job(traffic.crossing_fines, lateness_s=0)
    )
    runner.send(
        [make_report(0, vid, 70, seg=52) for vid in (1, 2)] + [make_report(120, 3)]
    )
    runner.send(
        [
            make_report(120, 1, 70, seg=56),
            make_report(121, 2, 70, seg=56),
            *make_moving_reports(1, 500, 83700, 80, 8),
        ]
    )
    assert runner.written("vid", "time1", "time2") == [(1, 0, 120)]
    runner.end(710)
    assert runner.written("vid", "time1", "time2") == [(1, 0, 120), (1, 500, 710)]


def test_silent_vehicles_flags_only_overdue_vehicles_that_have_not_exited(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark, tmp_path, make_append_job(traffic.silent_vehicles, lateness_s=500)
    )
    runner.send(
        [
            make_report(79, 1),
            make_report(80, 2),
            make_report(0, 3),
            make_report(0, 4),
            make_report(0, 5),
            make_report(200, 9),
        ]
    )
    runner.send([make_report(0, 3, lane=4), make_report(120, 4), make_report(121, 5)])
    runner.end(200)
    assert runner.written("vid", "time_s") == [(1, 79), (5, 0)]


def test_stop_warning_join_matches_in_either_arrival_order_until_state_expires(
    spark, tmp_path
):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        make_update_job(partial(stop_warnings.update_stop_warnings, lateness_s=100)),
    )
    runner.send([make_report(50, 1, pos=5000), make_report(79, 2, 61, pos=20_000)])
    runner.send(
        [
            make_report(80, 4, 61, 4000),
            make_report(60, 5, 60, 4000),
            make_report(70, 6, pos=20_000),
            make_report(179, 7, 70),
        ]
    )
    delete_last_commit(runner.output)
    runner.send([make_report(79, 3, 61, 3391), make_report(180, 7, 70)])
    runner.send([make_report(79, 8, 61, 3391)])
    assert runner.stored(
        stop_warnings.STOP_WARNINGS, "vid", "stopped_vid", "distance_m"
    ) == [(2, 6, 0), (3, 1, 1609)]
    assert (
        runner.stored(stop_warnings.LATE_REPORTS, "vid") == [(8,)]
        and Ledger(spark, runner.output).notes["n_late"] == 1
    )


def test_late_report_does_not_overwrite_newer_position(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_update_job(incremental.update_positions)
    )
    runner.send([make_report(60, 1, pos=10), make_report(60, 2, pos=10)])
    runner.send(
        [
            make_report(30, 1, pos=20),
            make_report(60, 2, pos=20),
            make_report(90, 1, spd=None),
        ]
    )
    assert runner.stored(incremental.POSITIONS, "vid", "pos") == [(1, 10), (2, 20)]


def test_missing_checkpoint_raises_instead_of_skipping_rows(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_update_job(incremental.update_positions)
    )
    runner.send([make_report(0)])
    runner.output = shutil.copytree(
        runner.output,
        str(tmp_path / "restored"),
        ignore=shutil.ignore_patterns("_checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="come from stream [0-9a-f]{8}"):
        runner.send([make_report(30)])


def test_watermark_advances_per_delivery_not_per_batch(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_update_job(deliveries.route_late_reports)
    )
    runner.send([make_report(100), make_report(900, spd=None)])
    runner.send(
        [
            make_report(0),
            make_report(99, delivery=2),
            make_report(100, delivery=2),
            make_report(300, delivery=2),
        ]
    )
    delete_last_commit(runner.output)
    runner.send([make_report(150, delivery=2), make_report(299, delivery=5)])
    assert runner.stored(deliveries.LATE_REPORTS, "time_s", "watermark_s") == [
        (99, 100),
        (299, 300),
    ]
    assert runner.stored(deliveries.ON_TIME_REPORTS, "time_s") == [
        (0,),
        (100,),
        (100,),
        (150,),
        (300,),
    ]


def test_late_report_contributes_only_to_open_windows(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_update_job(deliveries.update_window_sums)
    )
    runner.send([make_report(0, spd=1), make_report(60, spd=10)])
    runner.send([make_report(5, spd=100, delivery=2)])
    assert runner.stored(deliveries.CLOSED_WINDOWS, "window_start", "speed_sum") == [
        (-90, 1),
        (-60, 1),
    ]
    runner.end(60)
    window_sums = runner.stored(deliveries.CLOSED_WINDOWS, "window_start", "speed_sum")
    assert window_sums == [(-90, 1), (-60, 1), (-30, 111), (0, 111), (30, 10), (60, 10)]
    assert runner.stored(deliveries.OPEN_WINDOWS) == []
    assert deliveries.count_dropped_contributions(Ledger(spark, runner.output)) == 2


def test_count_windows_preserve_slide_offset_across_restarts(spark, tmp_path):
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        make_update_job(partial(deliveries.update_count_windows, size=3, slide=2)),
    )
    for event_times in ([50], [10, 70, 20, 30], [40]):
        runner.send([make_report(time_s) for time_s in event_times])
    windows = runner.stored(
        deliveries.COUNT_WINDOWS, "report_id", "time1", "time2", "n_reports"
    )
    assert windows == [(2, 10, 50, 2), (4, 10, 70, 3), (6, 20, 40, 3)]


def test_later_files_retract_invalidated_findings(spark, tmp_path):
    output_path = str(tmp_path / "output")

    def ingest_file(file_name, reports, *malformed_lines):
        write_lines(
            tmp_path / "feed" / file_name, [*map(as_line, reports), *malformed_lines]
        )
        query = report_files.watch_report_files(
            spark, str(tmp_path / "feed"), output_path, available_now=True
        )
        assert query.awaitTermination(300)
        return rows(report_files.read_current_findings(spark, output_path))

    first_batch = (
        make_moving_reports(1, 0, 83700, 80, 8)
        + make_stationary_reports(2, 0, 4)
        + make_stationary_reports(3, 0, 2)
        + [make_report(5, 4, 95)]
    )
    assert ingest_file("1.txt", first_batch, "1,2") == [
        ("accident", 2, 0, 90),
        ("average_speed", 1, 0, 210),
        ("speed", 4, 5, 5),
    ]
    delete_last_commit(output_path)
    second_batch = [
        make_report(300, 1, 20, seg=56),
        make_report(45, 2, pos=7),
    ] + make_stationary_reports(3, 60, 2)
    assert ingest_file("2.txt", second_batch) == [
        ("accident", 3, 0, 90),
        ("speed", 4, 5, 5),
    ]

    ledger = Ledger(spark, output_path)
    assert ledger.read(report_files.REPORT_EXPORT).count() == len(
        first_batch + second_batch
    )
    assert ledger.read(report_files.STATIONARY_EXPORT).count() == 9
    assert rows(ledger.read(report_files.QUARANTINE), "line", "reason") == [
        ("1,2", "too_few_cells")
    ]


def test_word_count_logs_only_changed_totals(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_ledger_job(words.start_word_count), "text_lines"
    )
    runner.send_lines(["a b a", None])
    delete_last_commit(runner.output)
    runner.send_lines(["A c"])
    assert runner.stored(words.TOTAL_LOG) == [
        (0, "a", 2),
        (0, "b", 1),
        (1, "a", 3),
        (1, "c", 1),
    ]


def test_running_counts_resume_after_restart(spark, tmp_path):
    runner = StreamingJobRunner(
        spark, tmp_path, make_update_job(words.update_running_counts), "text_lines"
    )
    runner.send_lines(["a b a"])
    delete_last_commit(runner.output)
    runner.send_lines(["c a"])
    assert runner.stored(words.RUNNING_COUNTS) == [
        ("a", 1, 1),
        ("a", 2, 1),
        ("a", 3, 2),
        ("b", 1, 1),
        ("c", 1, 2),
    ]


def test_top_words_are_emitted_when_window_closes(spark, tmp_path):
    noon = datetime(2024, 3, 4, 12, tzinfo=timezone.utc)
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        make_ledger_job(words.start_top_words, k=2, lateness_s=60),
        "text_lines",
    )
    runner.send_lines(["c b a"], noon + timedelta(seconds=299))
    runner.send_lines(["c"], noon + timedelta(seconds=250))
    assert runner.stored(words.TOP_WORDS) == []
    runner.send_lines(["d"], noon + timedelta(seconds=400))
    assert runner.stored(words.TOP_WORDS, "rank_no", "word", "occurrences") == [
        (1, "c", 2),
        (2, "a", 1),
    ]


def test_frequent_words_stay_within_error_bounds_with_limited_counters(spark, tmp_path):
    one_in, rng = 20, random.Random(10)
    runner = StreamingJobRunner(
        spark,
        tmp_path,
        make_update_job(partial(words.update_frequent_words, one_in=one_in)),
        "text_lines",
    )
    # One word is frequent only in the first batch, another only in the last; 100 others compete for counters in between.
    batches = [
        ["early"] * 160,
        [f"w{n % 100}" for n in range(2000)],
        ["late"] * 160 + ["rare"] * 60,
    ]
    exact_counts = Counter()
    for batch in batches:
        batch = batch + [f"x{rng.randrange(10**6)}" for _ in range(200)]
        exact_counts.update(batch)
        runner.send_lines([" ".join(batch)])
        assert len(runner.stored(words.WORD_COUNTERS)) <= 4 * one_in

    frequent_words = rows(words.read_frequent_words(Ledger(spark, runner.output)))
    assert [(word, total) for word, _, total in frequent_words] == [
        ("early", exact_counts.total()),
        ("late", exact_counts.total()),
    ]
    assert all(
        0 <= exact_counts[word] - estimate <= exact_counts.total() / (4 * one_in)
        for word, estimate, _ in frequent_words
    )
