"""Tests for rows scanned per window analysis step and for edge-case batches. All input lines are synthetic."""

from pyspark.sql.functions import lit

from milepost.sources.files import SPLIT, read_lines
from milepost.sources.ledger import Ledger
from milepost.sources.workspace import materialize, scratch_space
from milepost.streaming import deliveries, window_analysis
from milepost.streaming.lines import QUARANTINE
from tests.support import (
    as_line,
    make_moving_reports,
    make_report,
    rows,
    count_rows_read,
    make_stationary_reports,
    table,
    write_lines,
)


def batch(spark, path, lines):
    return read_lines(spark, write_lines(path, lines)).withColumn(SPLIT, lit(0))


def test_partitioned_materialize_preserves_schema_nulls_and_duplicates(spark):
    input_df = table(
        spark, [(None, 1), (False, None), (True, 3), (True, 3)], "flag boolean, n int"
    )
    with scratch_space(spark):
        materialized_df = materialize(input_df, by=["flag"])
        assert materialized_df.dtypes == input_df.dtypes and rows(
            materialized_df
        ) == rows(input_df)
        assert count_rows_read(spark, materialized_df.where("flag").collect) == 2
        assert rows(materialize(input_df.limit(0), by=["flag"])) == []


def test_side_outputs_do_not_rescan_full_batch(spark, tmp_path):
    moving_reports = [
        report
        for vid in range(1, 51)
        for report in make_moving_reports(vid, 0, 0, 50, 60)
    ]
    reports = [
        *sorted(
            moving_reports + make_stationary_reports(99, 0, 4),
            key=lambda report: report["time_s"],
        ),
        make_report(10, 98, 50),
    ]
    lines_df = batch(spark, tmp_path / "in.txt", ["cut", *map(as_line, reports)])
    ledger = Ledger(spark, f"{tmp_path}/out")
    n_rows_read = count_rows_read(
        spark, lambda: ledger.apply(0, lines_df, window_analysis.update_windows)
    )
    assert len(reports) < n_rows_read < 7 * len(reports)
    assert ledger.notes == {"n_splits": 1, "high_s": 1770, "n_late": 1}
    assert rows(ledger.read(QUARANTINE), "line") == [("cut",)]
    assert rows(ledger.read(window_analysis.ALERTS)) == [(99, 0, 0, 90, 0, 0, 0, 1000)]
    assert rows(
        ledger.read(window_analysis.LATE_REPORTS), "vid", "watermark_s", "behind_s"
    ) == [(98, 1770, 1760)]
    assert rows(ledger.read(window_analysis.LATE_SUMS), "window_start") == [
        (-90,),
        (-60,),
        (-30,),
        (0,),
    ]
    assert rows(ledger.read(deliveries.COUNT_WINDOWS), "time2", "n_reports") == [
        (0, 1),
        (30, 2),
        (60, 3),
        (90, 4),
    ]
    sums_df = spark.read.parquet(*ledger.folders(window_analysis.SPEED_SUMS))
    assert (
        sums_df.dtypes == ledger.read(window_analysis.SPEED_SUMS).dtypes
        and sums_df.count() == 50 * 59 + 7
    )


def test_handles_empty_malformed_duplicate_and_post_close_input(spark, tmp_path):
    ledger = Ledger(spark, f"{tmp_path}/out")
    duplicate_lines = [as_line(make_report(-5, 1, 50))] * 2

    def apply_batch(batch_id, lines):
        ledger.apply(
            batch_id,
            batch(spark, tmp_path / f"{batch_id}.txt", lines),
            window_analysis.update_windows,
        )
        return ledger.notes["n_splits"], ledger.notes["high_s"], ledger.notes["n_late"]

    assert apply_batch(0, []) == (0, None, 0)
    assert apply_batch(1, duplicate_lines) == (1, -5, 0)
    assert apply_batch(2, ["", as_line(make_report(None))]) == (2, -5, 0)
    window_analysis.close_all_windows(ledger)
    assert apply_batch(3, duplicate_lines) == (3, -5, 2)
    totals = rows(
        window_analysis.read_window_totals(ledger),
        "is_late",
        "n_reports",
        "speed_sum",
        "is_accident",
    )
    assert totals == [(False, 2, 100.0, False)] * 4 + [(True, 2, 100.0, False)] * 4
    assert rows(ledger.read(QUARANTINE), "reason") == [("empty",), ("not_integer",)]
