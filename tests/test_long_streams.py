"""End-to-end streaming tests covering arrival order, backlogs, raw text input and end-of-input handling."""

import os
import random
from collections import Counter
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from milepost.cli import main
from milepost.operators import accidents, zones
from milepost.queries import streams
from milepost.queries import words as word_queries
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.ledger import Ledger
from milepost.sources.tables import read_complete_reports, read_table
from milepost.sources.workspace import get_checkpoint_dir
from milepost.streaming import (
    deliveries,
    stop_warnings,
    traffic,
    window_analysis,
    words,
)
from milepost.streaming.feed import Feed
from milepost.streaming.intake import WatermarkedInput
from milepost.streaming.lines import QUARANTINE
from milepost.streaming.report_files import read_current_findings
from tests.awkward_data import generate_edge_case_reports, write_tables
from tests.support import (
    as_line,
    assert_same_table,
    make_moving_reports,
    delete_last_commit,
    make_report,
    create_reports_df,
    rows,
    run_sql,
    make_stationary_reports,
    table,
    write_lines,
)

POSITION_REPORTS_SCHEMA = TABLE_SCHEMAS["position_reports"]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)


def run(*args: object) -> None:
    assert main([str(arg) for arg in args]) == 0


@pytest.fixture(scope="module")
def true_order(spark, sample_dir, tmp_path_factory):
    """Publish the sample reports as a three-file backlog in delivery order and return the feed path."""
    feed = Feed(spark, str(tmp_path_factory.mktemp("feed")), POSITION_REPORTS_SCHEMA)
    reports = read_table(spark, sample_dir, "position_reports")
    for first_delivery in (1, 4, 7):
        feed.publish(
            reports.where(
                col("delivery").between(first_delivery, first_delivery + 2)
            ).coalesce(1)
        )
    return feed.path


@pytest.mark.parametrize(
    "job, at_once",
    [
        ("accident-alerts", accidents.accident_alerts),
        ("accident-windows", accidents.accident_windows),
        ("crossing-fines", zones.crossing_fines),
        ("slow-segments", streams.SLOW_SEGMENTS_SQL),
        ("silent-vehicles", streams.SILENT_VEHICLES_SQL),
    ],
    ids=["alerts", "windows", "fines", "slow", "silent"],
)
def test_every_report_is_processed_or_routed_to_late_output(
    spark, sample_dir, true_order, tmp_path, job, at_once
):
    run("stream", job, true_order, tmp_path / "out", "--batch-bytes", 1, "--end")
    stream_input = WatermarkedInput(
        spark,
        str(tmp_path / "out"),
        POSITION_REPORTS_SCHEMA,
        traffic.report_time(),
        traffic.LATENESS_S,
    )
    assert (
        stream_input.ledger.step_ids == [0, 1, 2]
        and stream_input.n_late == stream_input.late_rows().count() > 0
    )
    on_time_reports = read_complete_reports(spark, sample_dir).join(
        stream_input.late_rows(), "report_id", "left_anti"
    )
    if callable(at_once):
        expected = at_once(on_time_reports).toArrow()
    else:
        expected = run_sql(
            at_once,
            write_tables(
                tmp_path / "used",
                position_reports=on_time_reports.toArrow().to_pylist(),
            ),
        )
    assert_same_table(spark.read.parquet(str(tmp_path / "out")).toArrow(), expected)


def test_every_line_is_ranked_or_routed_to_late_output(spark, data_dirs, tmp_path):
    lines = read_table(spark, str(data_dirs["awkward"]), "text_lines")
    feed = Feed(spark, str(tmp_path / "feed"), TABLE_SCHEMAS["text_lines"])
    output_dir = str(tmp_path / "out")
    for predicate in ("line_id < 1400", "line_id >= 1400"):
        feed.publish(lines.where(predicate))
    run("top-words", feed.path, output_dir, "--batch-bytes", 1, "--end")
    late_lines = WatermarkedInput(
        spark, output_dir, feed.schema, words.sent_seconds(), words.LATENESS_S
    ).late_rows()
    on_time_dir = write_tables(
        tmp_path / "used",
        text_lines=lines.join(late_lines, "line_id", "left_anti").toArrow().to_pylist(),
    )
    assert not late_lines.isEmpty()
    assert_same_table(
        Ledger(spark, output_dir).read(words.TOP_WORDS).toArrow(),
        run_sql(word_queries.TOP_WORDS_SQL, on_time_dir),
    )


def test_end_of_input_flushes_all_alerts_and_closes_all_windows(
    spark, sample_dir, true_order, tmp_path, capsys
):
    run("stream", "accident-alerts", true_order, tmp_path / "alerts", "--catch-up")
    assert "run with --end" in capsys.readouterr().out
    assert spark.read.parquet(str(tmp_path / "alerts")).count() < 693
    run("stream", "accident-alerts", true_order, tmp_path / "alerts", "--end")
    alerts = rows(spark.read.parquet(str(tmp_path / "alerts")))
    assert alerts == rows(
        accidents.accident_alerts(read_complete_reports(spark, sample_dir))
    )

    run("maintain", "window-sums", true_order, tmp_path / "sums", "--follow", "--end")
    closed_windows = (
        Ledger(spark, str(tmp_path / "sums"))
        .read(deliveries.CLOSED_WINDOWS)
        .drop("n_reports")
    )
    assert_same_table(
        closed_windows.toArrow(),
        run_sql(streams.CLOSED_WINDOW_SUMS_SQL, Path(sample_dir)),
    )


def test_windowed_job_reads_raw_lines_and_persists_late_count(spark, tmp_path, capsys):
    def ingest_file(file_name, reports, mode_flag):
        write_lines(tmp_path / "in" / file_name, ["cut short", *map(as_line, reports)])
        run(
            "stream",
            "accident-alerts",
            tmp_path / "in",
            tmp_path / "out",
            "--raw",
            "--lateness",
            100,
            mode_flag,
        )
        return capsys.readouterr().out

    ingest_file("b.txt", make_stationary_reports(1, 1000, 2), "--catch-up")
    assert "late: 1\n" in ingest_file(
        "a.txt",
        [
            make_report(929, 2),
            make_report(930, 2),
            *make_stationary_reports(1, 1060, 2),
        ],
        "--end",
    )
    delete_last_commit(str(tmp_path / "out" / "_intake"))
    assert "late: 2\n" in ingest_file(
        "c.txt", make_stationary_reports(1, 1120, 1), "--catch-up"
    )
    assert rows(spark.read.parquet(str(tmp_path / "out")), "vid", "time1") == [
        (1, 1000)
    ]
    assert (
        Ledger(spark, str(tmp_path / "out" / "_intake")).read(QUARANTINE).count() == 3
    )


def test_window_analysis_is_consistent_across_files_batches_and_restarts(
    spark, tmp_path
):
    reports = [
        report
        for report in generate_edge_case_reports(random.Random(14))
        if -400 <= (report["time_s"] or 0) < 700
    ]
    lines = list(map(as_line, [*reports, *make_stationary_reports(7, 2000, 5) * 2]))
    output_dir = str(tmp_path / "out")
    for file_no, chunk in enumerate(
        [lines[:100], lines[100:200], lines[200:-7], lines[-7:]]
    ):
        os.utime(
            write_lines(tmp_path / "in" / f"{file_no}.txt", chunk),
            (10**9 + file_no,) * 2,
        )
        if file_no == 1:
            run("watch-windows", tmp_path / "in", output_dir, "--catch-up")
            delete_last_commit(output_dir)
    run("watch-windows", tmp_path / "in", output_dir, "--batch-bytes", 1, "--end")

    ledger = Ledger(spark, output_dir)
    reference_dir = write_tables(
        tmp_path / "all",
        report_lines=[{"line_id": n, "line": line} for n, line in enumerate(lines)],
    )
    totals = window_analysis.read_window_totals(ledger)
    assert_same_table(
        totals.toArrow(), run_sql(streams.WINDOW_TOTALS_SQL, reference_dir)
    )
    alerts = rows(ledger.read(window_analysis.ALERTS), "vid", "window_start")
    assert (7, 2010) in alerts and alerts == rows(
        totals.where("is_accident"), "vid", "window_start"
    )
    assert (
        ledger.notes["n_late"] == ledger.read(window_analysis.LATE_REPORTS).count() > 0
    )
    window_sizes = rows(
        ledger.read(deliveries.COUNT_WINDOWS).where("vid = 7"), "report_id", "n_reports"
    )
    assert [size for _, size in window_sizes] == [1, 2, 3] + [4] * 7


def test_backlog_split_into_micro_batches_yields_same_findings(spark, tmp_path):
    lines = list(
        map(
            as_line,
            make_moving_reports(1, 0, 83_700, 80, 8)
            + make_stationary_reports(2, 0, 4)
            + [make_report(5, 4, 95)],
        )
    )
    for file_no in range(2):
        write_lines(tmp_path / "in" / f"{file_no}.txt", lines[file_no::2])
    run("watch", tmp_path / "in", tmp_path / "out", "--batch-bytes", 1, "--catch-up")
    assert Ledger(spark, str(tmp_path / "out")).step_ids == [0, 1]
    findings = rows(read_current_findings(spark, str(tmp_path / "out")))
    assert findings == [
        ("accident", 2, 0, 90),
        ("average_speed", 1, 0, 210),
        ("speed", 4, 5, 5),
    ]


def test_emits_running_count_per_word_occurrence_from_plain_text_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(words, "_UPDATES_PER_RUN", 2)
    for file_name, lines in (("1.txt", ["To be, to", "to"]), ("2.txt", ["", "be to"])):
        write_lines(tmp_path / "in" / file_name, lines)
        for output_format in ("text", "table"):
            run(
                "stream-words",
                tmp_path / "in",
                tmp_path / output_format,
                "--per-occurrence",
                output_format,
                "--catch-up",
            )
            delete_last_commit(str(tmp_path / output_format))
    log_lines = [
        line
        for file in tmp_path.glob("text/update_log/*/*.txt")
        for line in file.read_text().splitlines()
    ]
    assert sorted(log_lines) == [
        "(be,1)",
        "(be,2)",
        "(to,1)",
        "(to,2)",
        "(to,3)",
        "(to,4)",
    ]
    counts = rows(
        Ledger(spark, str(tmp_path / "table")).read(words.RUNNING_COUNTS),
        "line_id",
        "word",
        "running_count",
    )
    assert [row[1:] for row in counts] == [
        ("be", 1),
        ("to", 1),
        ("to", 2),
        ("to", 3),
        ("be", 2),
        ("to", 4),
    ]


def test_steps_do_not_leak_files_in_shared_checkpoint_dir(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    initial_paths = set(checkpoint_dir.iterdir())
    for batch_id in range(20):
        ledger.apply(
            batch_id,
            table(spark, [("a b",)], "line string"),
            words.update_frequent_words,
        )
    assert set(checkpoint_dir.iterdir()) == initial_paths


def test_stop_warnings_join_each_report_pair_only_once(spark, tmp_path, monkeypatch):
    pair_counts = Counter()
    original_pairs_inside = stop_warnings.pairs_inside

    def spy_pairs_inside(*args):
        pairs = original_pairs_inside(*args)
        pair_counts.update(rows(pairs, "report_id", "stopped_report_id"))
        return pairs

    monkeypatch.setattr(stop_warnings, "pairs_inside", spy_pairs_inside)
    ledger = Ledger(spark, str(tmp_path))
    update = partial(stop_warnings.update_stop_warnings, lateness_s=100)
    for batch_id in range(3):
        ledger.apply(
            batch_id,
            create_reports_df(
                spark,
                [make_report(590, 1), make_report(610, 2, 70, 900)],
                10 * batch_id,
            ),
            update,
        )
    assert list(pair_counts.values()) == [1] * 9
