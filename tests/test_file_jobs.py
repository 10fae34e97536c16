"""Test batch job outputs, input validation and reruns. Malformed lines are synthetic test data."""

import hashlib
import random
from pathlib import Path

import pytest

from milepost.jobs import ingest, report_files, sorted_export
from milepost.jobs.report_files import MalformedLineError, analyse_report_files
from milepost.rules import Enforcement, Zone
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.files import read_csv, restore_text_files
from milepost.sources.ledger import Ledger
from tests.support import (
    as_line,
    make_moving_reports,
    make_report,
    create_reports_df,
    rows,
    make_seven_stop_reports,
    make_stationary_reports,
    table,
    write_lines,
)

HEADER = "Time,VID,Spd,XWay,Lane,Dir,Seg,Pos"
VALID_LINES = [
    *map(
        as_line,
        make_moving_reports(1, 0, 83700, 80, 8) + make_stationary_reports(2, 30, 4),
    ),
    "+030,7,95,1,2,0,52,83668,extra",
]
INVALID_LINES = [HEADER, "", "30,8,95,1"]


@pytest.fixture
def feed(tmp_path):
    write_lines(tmp_path / "feed" / "a.txt", VALID_LINES[:10] + INVALID_LINES)
    write_lines(tmp_path / "feed" / "b.txt", VALID_LINES[10:])
    return str(tmp_path / "feed")


def list_visible_paths(directory: Path) -> list[Path]:
    return sorted(
        path
        for path in directory.iterdir()
        if not path.name.startswith((".", "_SUCCESS"))
    )


class TestTrafficAnalysis:
    def test_writes_findings_exports_and_quarantine(self, spark, feed, tmp_path):
        output_dir = str(tmp_path / "out")
        analyse_report_files(spark, feed, output_dir)
        assert rows(report_files.read_findings(spark, output_dir)) == [
            ("accident", 2, 30, 120),
            ("average_speed", 1, 0, 210),
            ("speed", 7, 30, 30),
        ]
        assert report_files.STATIONARY_EXPORT.read(spark, output_dir).count() == 4
        assert report_files.REPORT_EXPORT.read(spark, output_dir).count() == len(
            VALID_LINES
        )
        quarantine = rows(
            spark.read.parquet(f"{output_dir}/quarantine"), "line", "file_name"
        )
        assert [(line, Path(name).name) for line, name in quarantine] == [
            (line, "a.txt") for line in sorted(INVALID_LINES)
        ]

    def test_speed_limits_and_zone_bounds_are_configurable(self, spark, feed, tmp_path):
        output_dir = str(tmp_path / "out")
        analyse_report_files(
            spark, feed, output_dir, rules=Enforcement(95, Zone(53, 55, 50))
        )
        findings = rows(report_files.read_findings(spark, output_dir))
        assert findings == [("accident", 2, 30, 120), ("average_speed", 1, 60, 150)]

    def test_single_file_mode_writes_regular_files_without_headers(
        self, spark, feed, tmp_path
    ):
        outputs = [
            report_files.SPEED_FINES,
            report_files.SPEED_FINE_TEXT,
            report_files.AVERAGE_SPEED_FINES,
        ]
        empty_zone_rules = Enforcement(zone=Zone(1, 2))
        analyse_report_files(
            spark,
            feed,
            str(tmp_path / "out"),
            outputs,
            empty_zone_rules,
            single_file=True,
        )
        contents_by_name = {
            path.name: path.is_file() and path.read_text()
            for path in list_visible_paths(tmp_path / "out")
        }
        assert contents_by_name == {
            "speedFines.csv": "30,7,95,1,2,0,52,83668\n",
            "speedFines.txt": "30, 7, 1, 52, 0, 95\n",
            "averageSpeedFines.csv": "",
            "quarantine": False,
        }

    def test_writes_nothing_if_any_output_exists(self, spark, feed, tmp_path):
        existing_file = tmp_path / "out" / "accidents.csv"
        write_lines(existing_file, ["keep me"])
        with pytest.raises(FileExistsError, match="accidents.csv"):
            analyse_report_files(spark, feed, str(tmp_path / "out"))
        assert (
            list_visible_paths(tmp_path / "out") == [existing_file]
            and existing_file.read_text() == "keep me\n"
        )

    def test_strict_mode_fails_on_malformed_lines_before_writing(
        self, spark, feed, tmp_path
    ):
        with pytest.raises(MalformedLineError, match="a.txt"):
            analyse_report_files(spark, feed, str(tmp_path / "out"), strict=True)
        assert not (tmp_path / "out").exists()

    def test_report_export_round_trips(self, spark, feed, tmp_path):
        export = report_files.REPORT_EXPORT
        first_dir = str(tmp_path / "first")
        second_dir = str(tmp_path / "second")
        analyse_report_files(spark, feed, first_dir, [export])
        analyse_report_files(
            spark, f"{first_dir}/{export.name}", second_dir, [export], strict=True
        )
        assert rows(export.read(spark, second_dir)) == rows(
            export.read(spark, first_dir)
        )


class TestSortedExport:
    @pytest.fixture
    def exports(self, tmp_path):
        lines = random.Random(7).sample(
            [as_line(report) for report in make_seven_stop_reports()], 120
        )
        write_lines(
            tmp_path / "in" / "a.csv", [HEADER, *lines[:50], "1,2,left,4,5,6,7,8"]
        )
        write_lines(
            tmp_path / "in" / "b.csv", [HEADER, *lines[50:60], HEADER, *lines[60:]]
        )
        return str(tmp_path / "in")

    def test_single_file_output_matches_expected_checksum(
        self, spark, exports, tmp_path
    ):
        export_dir = Path(
            sorted_export.sort_exports(
                spark, exports, str(tmp_path / "out"), single_file=True
            )
        )
        digest = hashlib.sha256((export_dir / "sorted.csv").read_bytes()).hexdigest()
        assert (
            digest == "0968914ea64b10951595448cf2d67e4f2f5db2ebb87931cc69e25d3df9150066"
        )
        assert rows(spark.read.parquet(str(export_dir / "quarantine")), "line") == [
            ("1,2,left,4,5,6,7,8",)
        ]
        inferred_df = read_csv(spark, str(export_dir / "sorted.csv"), header=True)
        assert inferred_df.dtypes == [(name, "int") for name in HEADER.split(",")]

    def test_part_files_are_ordered_by_name_and_rows_numbered_across_splits(
        self, spark, exports, tmp_path
    ):
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.files.maxPartitionBytes", "150")
        output_dir = str(tmp_path / "out")
        part_files = list_visible_paths(
            Path(sorted_export.sort_exports(session, exports, output_dir))
            / "sorted.csv"
        )
        lines_per_file = [
            part_file.read_text().splitlines() for part_file in part_files
        ]
        expected_lines = [as_line(report) for report in make_seven_stop_reports()]
        assert len(lines_per_file) > 1 and all(
            lines[0] == HEADER for lines in lines_per_file
        )
        assert [
            line for lines in lines_per_file for line in lines[1:]
        ] == expected_lines
        numbered_rows = rows(sorted_export.read_sorted_export(session, output_dir))
        assert [
            (row_no, ",".join(map(str, values))) for row_no, *values in numbered_rows
        ] == list(enumerate(expected_lines, 1))

    def test_rerun_overwrites_export_only_on_success(
        self, spark, exports, tmp_path, monkeypatch
    ):
        output_dir = str(tmp_path / "out")
        export_dir = sorted_export.sort_exports(spark, exports, output_dir)
        new_input_path = write_lines(
            tmp_path / "newer.csv",
            [HEADER, "1,,0,0,0,0,0,0", "9,10,0,0,0,0,0,0", ",9,0,0,0,0,0,0"],
        )
        assert (
            sorted_export.sort_exports(spark, new_input_path, output_dir) == export_dir
        )
        monkeypatch.setattr(sorted_export, "sortable_name", lambda _: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            sorted_export.sort_exports(spark, exports, output_dir)
        assert rows(
            sorted_export.read_sorted_export(spark, output_dir), "row_no", "vid"
        ) == [(1, 9), (2, 10), (3, None)]
        assert [path.name for path in list_visible_paths(tmp_path / "out")] == [
            "_replaced",
            "export",
        ]
        assert len(list_visible_paths(tmp_path / "out" / "_replaced")) == 1

    def test_does_not_overwrite_unmanaged_files(self, spark, exports, tmp_path):
        unmanaged_file = Path(
            write_lines(tmp_path / "out" / "export" / "sorted.csv", ["mine"])
        )
        with pytest.raises(FileExistsError):
            sorted_export.sort_exports(spark, exports, str(tmp_path / "out"))
        assert unmanaged_file.read_text() == "mine\n"

    def test_sortable_name_preserves_order_beyond_spark_zero_padding(self):
        part_names = [
            f"part-{task_id:05d}-0a-c1-c{file_no:03d}.csv"
            for task_id in (99_999, 100_000)
            for file_no in (999, 1000)
        ]
        assert (
            sorted(part_names)
            != part_names
            == sorted(part_names, key=sorted_export.sortable_name)
        )

    def test_restored_files_preserve_header_position_and_source_names(
        self, spark, tmp_path
    ):
        lines = [("b.csv", 2, "broken"), ("a.csv", 1, HEADER), ("b.csv", 1, HEADER)]
        restored_path = restore_text_files(
            table(spark, lines, TABLE_SCHEMAS["export_lines"]),
            str(tmp_path / "in"),
            "line_no",
        )
        assert [
            file.read_text().split()[0] for file in tmp_path.glob("in/*/*.txt")
        ] == [HEADER] * 2
        export_dir = sorted_export.sort_exports(
            spark, restored_path, str(tmp_path / "out")
        )
        assert (
            "/file_name=b.csv/"
            in spark.read.parquet(f"{export_dir}/quarantine").first().file_name
        )


def test_restore_text_files_sanitizes_file_names(spark, tmp_path):
    lines = [(name, 1, HEADER) for name in ("a_1-b.csv", "../é 事:2", "x" * 300)]
    restore_text_files(
        table(spark, lines, TABLE_SCHEMAS["export_lines"]),
        str(tmp_path / "in"),
        "line_no",
    )
    names = {
        file.parent.name.removeprefix("file_name=")
        for file in tmp_path.glob("in/*/*.txt")
    }
    assert names == {"a_1-b.csv", ".._____2", "x" * 200}


def test_file_loads_are_atomic_and_idempotent(spark, tmp_path):
    def load_lines(*lines):
        numbered_lines = [(line_id, *line) for line_id, line in enumerate(lines)]
        ingest.load_clean_files(
            table(spark, numbered_lines, TABLE_SCHEMAS["report_lines"]),
            Ledger(spark, str(tmp_path)),
        )
        return rows(ingest.load_summary(Ledger(spark, str(tmp_path))))

    valid_line = "1,2,3,4,5,6,7,8"
    first_batch = [
        ("a", valid_line),
        ("a", valid_line),
        ("A", valid_line),
        ("A", "1,2,3,4,5,6,7,x"),
        ("A", None),
    ]
    assert load_lines(*first_batch) == [("A", 3, 2, 3, 0), ("a", 2, 0, None, 2)]
    assert load_lines(*first_batch) == [("A", 3, 2, 3, 0), ("a", 2, 0, None, 2)]
    assert load_lines(("A", valid_line)) == [("A", 1, 0, None, 1), ("a", 2, 0, None, 2)]


def test_archive_is_partitioned_by_event_hour_and_idempotent(spark, tmp_path):
    reports = [
        make_report(-1),
        make_report(None),
        make_report(0, vid=None),
        make_report(2_160_000),
        make_report(3599),
        make_report(None),
    ]
    for batch in (reports[:3], reports, reports):
        ingest.archive_by_event_hour(create_reports_df(spark, batch), str(tmp_path))
    assert [path.name for path in list_visible_paths(tmp_path / "reports")] == [
        "event_hour=-1",
        "event_hour=0",
        "event_hour=600",
    ]
    archive = ingest.read_archive(spark, str(tmp_path))
    assert rows(archive.selectExpr("report_id", "unix_millis(event_time)", "pos")) == [
        (1, -1000, 1000),
        (3, 0, 1000),
        (4, 2_160_000_000, 1000),
        (5, 3_599_000, 1000),
    ]
    assert rows(spark.read.parquet(str(tmp_path / "quarantine")), "report_id") == [
        (2,),
        (6,),
    ]
