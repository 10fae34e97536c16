"""Streaming jobs that depend on arrival order: late report routing, window finalization and count windows.

A delivery's watermark is the maximum event time of all earlier deliveries. Spark's built-in watermark advances per
micro-batch, so backlogs and restarts would affect it. This one is stored in the ledger's notes and depends only on
the data.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, create_map, desc, lit, when

from milepost.functions.arithmetic import span
from milepost.functions.road import is_complete
from milepost.jobs.incremental import (
    VEHICLE_PARTITION,
    repartition_by_vehicle,
    read_rows_for_keys,
)
from milepost.operators.accidents import filter_stationary_reports
from milepost.operators.windows import (
    count_windows,
    merge_window_partials,
    number_reports,
    explode_window_partials,
)
from milepost.plans.groups import get_top_k_per_key
from milepost.rules import ACCIDENT_RULE, TRAFFIC_WINDOW, SlidingWindow
from milepost.schemas import TABLE_SCHEMAS
from milepost.session import run_concurrently
from milepost.sources.ledger import Ledger, Step, Table
from milepost.sources.workspace import materialize
from milepost.streaming.feed import is_end_of_feed
from milepost.streaming.traffic import report_time


def _with_delivery_watermark(step: Step, batch: DataFrame) -> DataFrame:
    """Return the batch's complete reports with a `watermark_s` column, which is null for the first delivery.

    Also updates the step's notes with the latest `watermark_s` and the end-of-feed flag `ended`.
    """
    notes = step.notes
    stats = (
        batch.groupBy("delivery")
        .agg(F.max(report_time()), bool_or(is_end_of_feed(batch)))
        .collect()
    )
    notes["ended"] = notes.get("ended", False) or any(ended for _, _, ended in stats)
    map_entries = []
    for delivery, max_time_s in sorted(
        (delivery, time_s) for delivery, time_s, _ in stats if time_s is not None
    ):
        if "delivery" not in notes or delivery > notes["delivery"]:
            notes["delivery"], notes["watermark_s"] = delivery, notes.get("high_s")
        notes["high_s"] = max(max_time_s, notes.get("high_s", max_time_s))
        map_entries += [lit(delivery), lit(notes["watermark_s"])]
    watermark_by_delivery = create_map(*map_entries).cast("map<int, int>")
    return batch.where(is_complete()).withColumn(
        "watermark_s", watermark_by_delivery[col("delivery")]
    )


ON_TIME_REPORTS = Table("on_time", TABLE_SCHEMAS["position_reports"])
LATE_REPORTS = Table(
    "late", f"{TABLE_SCHEMAS['position_reports']}, watermark_s int, behind_s bigint"
)


def route_late_reports(step: Step, batch: DataFrame) -> None:
    """Route reports older than their delivery's watermark to `LATE_REPORTS` and the rest to `ON_TIME_REPORTS`."""
    reports_df = _with_delivery_watermark(step, batch).withColumn(
        "behind_s", span("time_s", "watermark_s")
    )
    table_name = when(col("behind_s") > 0, LATE_REPORTS.name).otherwise(
        ON_TIME_REPORTS.name
    )
    step.route(reports_df, table_name, [ON_TIME_REPORTS, LATE_REPORTS])


_WINDOW_SCHEMA = (
    "vid bigint, window_start bigint, last_time int, speed_sum double, n_reports bigint"
)
CLOSED_WINDOWS = Table("closed_windows", _WINDOW_SCHEMA)
OPEN_WINDOWS = Table("open_windows", _WINDOW_SCHEMA, snapshot=True)
DROPPED_WINDOW_CONTRIBUTIONS = Table("dropped_as_late", _WINDOW_SCHEMA)


def update_window_sums(
    step: Step, batch: DataFrame, window: SlidingWindow = TRAFFIC_WINDOW
) -> None:
    """Update per-vehicle window aggregates, emitting each window once when the watermark reaches its end.

    A report is excluded from windows that closed before its delivery. These late contributions are recorded in
    `DROPPED_WINDOW_CONTRIBUTIONS`.
    """
    window_end = col("window_start") + window.length_s
    feed_already_ended = lit(step.notes.get("ended", False))
    partials_df = explode_window_partials(
        _with_delivery_watermark(step, batch), window, "watermark_s"
    )
    partials_df = step.ledger.read(OPEN_WINDOWS).unionByName(
        partials_df, allowMissingColumns=True
    )
    is_late = feed_already_ended | coalesce(
        window_end <= col("watermark_s"), lit(False)
    )
    sums_df = merge_window_partials(partials_df.withColumn("late", is_late), "late")
    is_closed = lit(step.notes["ended"]) | (
        window_end <= lit(step.notes.get("watermark_s"))
    )
    table_name = (
        when(col("late"), DROPPED_WINDOW_CONTRIBUTIONS.name)
        .when(is_closed, CLOSED_WINDOWS.name)
        .otherwise(OPEN_WINDOWS.name)
    )
    step.route(
        sums_df,
        table_name,
        [CLOSED_WINDOWS, OPEN_WINDOWS, DROPPED_WINDOW_CONTRIBUTIONS],
    )


def close_window_sums(ledger: Ledger) -> None:
    """Mark the input of `update_window_sums` as ended and close all open windows. Any subsequent report is late."""
    if not ledger.notes.get("ended"):
        with ledger.step() as step:
            step.notes["ended"] = True
            step.write(CLOSED_WINDOWS, ledger.read(OPEN_WINDOWS))
            step.clear(OPEN_WINDOWS)


def count_dropped_contributions(ledger: Ledger) -> int:
    """Return the number of (report, window) contributions dropped as late so far."""
    return (
        ledger.read(DROPPED_WINDOW_CONTRIBUTIONS).agg(F.sum("n_reports")).first()[0]
        or 0
    )


COUNT_WINDOWS = Table(
    "count_windows", "report_id bigint, vid bigint, time1 int, time2 int, n_reports int"
)


def update_count_windows(
    step: Step, batch: DataFrame, size: int = ACCIDENT_RULE.n_reports, slide: int = 1
) -> None:
    """Emit count windows over each vehicle's stationary reports in arrival order.

    The state holds each vehicle's latest reports and their sequence numbers. New reports continue the sequence.
    """

    def get_latest_reports(df: DataFrame) -> DataFrame:
        return get_top_k_per_key(df, ["vid"], [desc("seq_no")], max(size - 1, 1)).drop(
            "rank_no"
        )

    state_table = Table(
        "recent_reports",
        "vid bigint, seq_no bigint, time_s int",
        merge=get_latest_reports,
        partition=VEHICLE_PARTITION,
    )
    new_df = materialize(
        filter_stationary_reports(batch.where(is_complete())).select(
            "report_id", "vid", "time_s"
        )
    )
    state_df = read_rows_for_keys(step, state_table, new_df.select("vid"))
    max_seq_df = state_df.groupBy("vid").agg(F.max("seq_no").alias("seq_no"))
    numbered_df = materialize(number_reports(new_df, ["report_id"], max_seq_df))
    windows_df = count_windows(
        state_df.unionByName(numbered_df, allowMissingColumns=True), size, slide
    )
    run_concurrently(
        batch.sparkSession,
        lambda: step.write(COUNT_WINDOWS, windows_df.where("report_id IS NOT NULL")),
        lambda: step.write(
            state_table, repartition_by_vehicle(get_latest_reports(numbered_df))
        ),
    )
