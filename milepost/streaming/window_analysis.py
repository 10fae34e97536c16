"""Aggregate raw report files into per-vehicle windows, using a monotonically increasing watermark.

The watermark advances per line: a report is late for a window if any earlier line has reached the window's end.
Results therefore depend only on line order, not on how the lines are split across files, batches or runs.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_if,
    flatten,
    greatest,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.arithmetic import bucket, span, as_long
from milepost.functions.road import is_stationary
from milepost.operators.accidents import WINDOW_ALERT_FIELDS, place_range_aggregates
from milepost.operators.windows import merge_window_partials, explode_window_partials
from milepost.plans.prefix import with_preceding_max
from milepost.rules import ACCIDENT_RULE, AccidentRule
from milepost.schemas import PLACE_KEYS, REPORT_SCHEMA
from milepost.session import run_concurrently
from milepost.sources.files import BATCH_BYTES, read_line_stream
from milepost.sources.ledger import Ledger, Step, Table
from milepost.sources.workspace import materialize
from milepost.streaming.deliveries import update_count_windows
from milepost.streaming.lines import receive_reports, get_split_id
from milepost.streaming.sinks import apply_batches

_SUMS_SCHEMA = (
    "vid int, window_start bigint, n_reports bigint, last_time int, speed_sum double"
)
_LOCATION_SCHEMA = "struct<xway: int, dir: int, seg: int, pos: int>"

SPEED_SUMS = Table("speed_sums", f"{_SUMS_SCHEMA}, is_accident boolean")
LATE_SUMS = Table("late_sums", _SUMS_SCHEMA)
ALERTS = Table(
    "accidents",
    "vid int, window_start bigint, time1 int, time2 int, xway int, seg int, dir int, pos int",
)
LATE_REPORTS = Table(
    "late_reports",
    f"report_id bigint, {REPORT_SCHEMA}, watermark_s int, behind_s bigint",
)
_OPEN_WINDOWS = Table(
    "open_windows",
    f"{_SUMS_SCHEMA}, moved boolean, first_place {_LOCATION_SCHEMA}, last_place {_LOCATION_SCHEMA}, seen array<struct<time_s: int, lane: int>>",
    snapshot=True,
)


def watch_windows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rule: AccidentRule = ACCIDENT_RULE,
    *,
    available_now: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume the analysis of files arriving in `input_dir`, writing to a ledger in `output_dir`."""
    lines = read_line_stream(spark, input_dir, batch_bytes)
    update = partial(update_windows, rule=rule)
    return apply_batches(
        lines, Ledger(spark, output_dir), update, available_now=available_now
    )


def close_all_windows(ledger: Ledger, rule: AccidentRule = ACCIDENT_RULE) -> None:
    """Mark the input of a stopped analysis as complete and close all windows. Any subsequent report is late."""
    if not ledger.notes.get("ended"):
        with ledger.step() as step:
            step.notes["ended"] = True
            step.clear(_OPEN_WINDOWS)
            _write_closed_windows(
                step,
                ledger.read(_OPEN_WINDOWS).withColumn(
                    "is_accident", _is_accident(rule)
                ),
            )


def update_windows(
    step: Step, lines: DataFrame, rule: AccidentRule = ACCIDENT_RULE
) -> None:
    """Merge a batch of lines into the open windows, and write the windows closed by the new watermark.

    A report that is late for any of its windows also goes to `LATE_REPORTS`, and is counted in `step.notes["n_late"]`.
    """
    window, metadata = rule.window, step.notes

    def is_window_closed(watermark_s: Column, window_start: Column) -> Column:
        is_expired = coalesce(watermark_s >= window_start + window.length_s, lit(False))
        return is_expired | lit(metadata.get("ended", False))

    parsed_reports = receive_reports(step, lines).withColumn(
        "split", get_split_id("report_id")
    )
    reports = with_preceding_max(
        parsed_reports, [], ["report_id"], {"watermark_s": col("time_s")}, part="split"
    )
    reports = reports.withColumn(
        "watermark_s", greatest("watermark_s", lit(metadata.get("high_s")))
    )
    first_window_start = (
        bucket(as_long("time_s") - window.length_s, window.slide_s) + 1
    ) * window.slide_s
    # Partition reports and windows by the flags that the outputs filter on, so each output scans only its own rows.
    report_flags = {
        "is_late": is_window_closed(col("watermark_s"), first_window_start),
        "is_stationary": is_stationary(),
    }
    max_time_s = greatest(F.max("time_s"), lit(metadata.get("high_s"))).alias("high_s")
    observation = Observation()
    reports = reports.withColumns(report_flags).observe(
        observation, max_time_s, count_if("is_late").alias("n_late")
    )
    reports = materialize(reports, by=list(report_flags))
    metadata["high_s"], metadata["n_late"] = (
        observation.get["high_s"],
        metadata.get("n_late", 0) + observation.get["n_late"],
    )
    late_reports = reports.where("is_late").withColumn(
        "behind_s", span("time_s", "watermark_s")
    )

    partials = _shares(reports, rule).withColumn(
        "is_late", is_window_closed(col("watermark_s"), col("window_start"))
    )
    open_windows = step.ledger.read(_OPEN_WINDOWS).withColumn("is_late", lit(False))
    windows = _merge_partial_aggregates(
        partials.drop("watermark_s").unionByName(open_windows), rule
    )
    is_closed = is_window_closed(lit(metadata["high_s"]), col("window_start"))
    window_flags = {
        "closes": is_closed,
        "is_accident": is_closed & ~col("is_late") & _is_accident(rule),
    }
    windows = materialize(
        windows.withColumns(window_flags), by=["is_late", *window_flags]
    )
    on_time_windows = windows.where("NOT is_late")
    run_concurrently(
        lines.sparkSession,
        lambda: _write_closed_windows(step, on_time_windows.where("closes")),
        lambda: step.write(_OPEN_WINDOWS, on_time_windows.where("NOT closes")),
        lambda: step.write(LATE_SUMS, windows.where("is_late")),
        lambda: step.write(LATE_REPORTS, late_reports),
        lambda: update_count_windows(
            step, reports.where("is_stationary"), rule.n_reports
        ),
    )


def read_window_totals(ledger: Ledger) -> DataFrame:
    """Return the totals of closed windows, with each window's late data in a separate row flagged `is_late`."""
    late_totals = merge_window_partials(ledger.read(LATE_SUMS)).withColumns(
        {"is_late": lit(True), "is_accident": lit(False)}
    )
    totals = (
        ledger.read(SPEED_SUMS)
        .withColumn("is_late", lit(False))
        .unionByName(late_totals)
    )
    return totals.select(
        "vid",
        "window_start",
        "is_late",
        "n_reports",
        "last_time",
        "speed_sum",
        "is_accident",
    )


def _shares(reports: DataFrame, rule: AccidentRule) -> DataFrame:
    """Explode each report into one partial aggregate per window, with the columns that the accident rule needs."""
    location = when(is_stationary(), struct(*PLACE_KEYS))
    accident_cols = {
        "moved": ~is_stationary(),
        "first_place": location,
        "last_place": location,
        "seen": when(is_stationary(), array(struct("time_s", "lane"))),
    }
    return explode_window_partials(
        reports.withColumns(accident_cols), rule.window, "watermark_s", *accident_cols
    )


def _merge_partial_aggregates(partials: DataFrame, rule: AccidentRule) -> DataFrame:
    """Merge the partial aggregates of each window.

    Stationary reports at one location are deduplicated by time and lane, the only fields in which they can differ.
    At most `rule.n_reports + 1` are kept, since one extra is enough to rule out an accident.
    """
    distinct_reports = F.slice(
        array_distinct(flatten(collect_set("seen"))), 1, rule.n_reports + 1
    )
    accident_aggs = [
        bool_or("moved").alias("moved"),
        *place_range_aggregates("first_place", "last_place"),
        distinct_reports.alias("seen"),
    ]
    return merge_window_partials(partials, "is_late", also=accident_aggs)


def _is_accident(rule: AccidentRule) -> Column:
    return (
        ~col("moved")
        & (size("seen") == rule.n_reports)
        & (col("first_place") == col("last_place"))
    )


def _write_closed_windows(step: Step, closed_windows: DataFrame) -> None:
    alerts = closed_windows.where("is_accident").selectExpr(
        "vid",
        "window_start",
        "array_min(seen.time_s) AS time1",
        "last_time AS time2",
        "first_place.*",
    )
    step.write(SPEED_SUMS, closed_windows)
    step.write(ALERTS, alerts.select(*WINDOW_ALERT_FIELDS))
