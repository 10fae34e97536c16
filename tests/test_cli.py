"""Tests for CLI commands and exit codes."""

import subprocess
import sys
from pathlib import Path

import pytest

import milepost
from milepost.cli import main
from milepost.sources.ledger import Ledger
from milepost.streaming.resends import DISTINCT_REPORTS
from milepost.streaming.words import read_latest_totals
from tests.support import make_report, create_reports_df, rows, write_lines

pytestmark = pytest.mark.usefixtures("spark")


def run(*arguments: object) -> int:
    return main([str(argument) for argument in arguments])


@pytest.fixture
def feed(tmp_path):
    write_lines(tmp_path / "feed" / "1.txt", ["30,7,85,1,2,0,52,83668", "cut short"])
    return tmp_path / "feed"


def test_analyse_writes_output_and_refuses_to_overwrite(feed, tmp_path, capsys):
    arguments = [
        "analyse",
        feed,
        tmp_path / "out",
        "--speed-limit",
        80,
        "--single-file",
        "--only",
        "speed-fine-text",
    ]
    assert run(*arguments) == 0
    assert (tmp_path / "out" / "speedFines.txt").read_text() == "30, 7, 1, 52, 0, 85\n"
    assert run(*arguments) == 1
    assert "refusing to overwrite" in capsys.readouterr().err


@pytest.mark.parametrize("options", [["--strict"], ["--zone", 56, 52]])
def test_analyse_returns_nonzero_exit_code_on_error(feed, tmp_path, options):
    assert run("analyse", feed, tmp_path / "out", *options) == 1


@pytest.mark.parametrize(
    "command", ["analyse", "watch", "sort-exports", "stream-words"]
)
def test_missing_input_fails(tmp_path, command):
    assert run(command, tmp_path / "missing", tmp_path / "out") == 1


@pytest.mark.parametrize(
    "source", ["socket://localhost", "socket://:9999", "socket://localhost:port"]
)
def test_rejects_malformed_socket_address(tmp_path, source):
    assert run("stream-words", source, tmp_path / "out") == 1


def test_invalid_arguments_exit_with_usage_message():
    command = [sys.executable, "-m", "milepost", "stream-words", "only-one"]
    result = subprocess.run(
        command, cwd=Path(milepost.__file__).parents[1], capture_output=True, text=True
    )
    assert result.returncode == 2 and "usage: milepost stream-words" in result.stderr


def test_findings_can_be_saved_after_watch(spark, feed, tmp_path):
    assert run("findings", tmp_path / "out") == 1
    assert run("watch", feed, tmp_path / "out", "--speed-limit", 80, "--catch-up") == 0
    assert run("findings", tmp_path / "out", "--save", tmp_path / "saved") == 0
    assert rows(spark.read.parquet(str(tmp_path / "saved"))) == [("speed", 7, 30, 30)]


def test_batch_and_streaming_word_counts_match(spark, feed, tmp_path, capsys):
    assert run("count-words", tmp_path / "batch", "--input", feed, "--show") == 0
    assert run("stream-words", feed, tmp_path / "stream", "--catch-up", "--show") == 0
    assert capsys.readouterr().out.count("short") == 2
    counts = rows(spark.read.parquet(str(tmp_path / "batch")))
    assert ("short", 1) in counts and counts == rows(
        read_latest_totals(Ledger(spark, str(tmp_path / "stream")))
    )


def test_stream_maintain_and_deduplicate_on_parquet_reports(spark, tmp_path, capsys):
    reports_path = tmp_path / "reports"
    create_reports_df(
        spark, [make_report(0, spd=95), make_report(30, delivery=2)]
    ).write.parquet(str(reports_path))
    assert (
        run("stream", "speed-fines", reports_path, tmp_path / "fines", "--catch-up")
        == 0
    )
    assert rows(spark.read.parquet(str(tmp_path / "fines")), "spd") == [(95,)]
    assert run("maintain", "stops", reports_path, tmp_path / "stops") == 0
    assert "applied deliveries: [1, 2]" in capsys.readouterr().out
    assert (
        run(
            "maintain",
            "stops",
            reports_path,
            tmp_path / "stops",
            "--follow",
            "--catch-up",
        )
        == 1
    )
    assert run("deduplicate", reports_path, tmp_path / "clean", "--catch-up") == 0
    assert Ledger(spark, str(tmp_path / "clean")).read(DISTINCT_REPORTS).count() == 2


def test_purge_runs_on_existing_archive(spark, tmp_path, capsys):
    create_reports_df(spark, [make_report(0), make_report(10**6)]).write.parquet(
        str(tmp_path / "reports")
    )
    assert (
        run("archive", tmp_path / "reports", tmp_path / "archive")
        == run("purge", tmp_path / "archive")
        == 0
    )
    assert capsys.readouterr().out.endswith("/part=0\n")


def test_predefined_query_prints_results(data_root, capsys):
    assert run("query", "top_speeders", data_root / "sf0.001") == 0
    assert "n_offences" in capsys.readouterr().out
