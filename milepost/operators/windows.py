"""Per-vehicle event-time and count-based windows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit

from milepost.functions.event_time import CLOCK, clock, time_window, window_start
from milepost.operators.accidents import filter_stationary_reports
from milepost.plans.prefix import RANGE_NO, with_range_no, with_row_number
from milepost.plans.timeline import with_bounded_window_columns
from milepost.rules import ACCIDENT_RULE, TRAFFIC_WINDOW, SlidingWindow
from milepost.sources.workspace import materialize

COUNT_WINDOW_FIELDS = ("report_id", "vid", "time1", "time2", "n_reports")


def explode_window_partials(
    reports: DataFrame, window: SlidingWindow, *passthrough_cols: str
) -> DataFrame:
    """Explode each report into one partial aggregate per window containing it, for `merge_window_partials`."""
    return (
        reports.withColumn(CLOCK, clock("time_s"))
        .select("*", time_window(window))
        .select(
            "vid",
            window_start(),
            *passthrough_cols,
            col("time_s").alias("last_time"),
            col("spd").cast("double").alias("speed_sum"),
            lit(1).alias("n_reports"),
        )
    )


def merge_window_partials(
    partials: DataFrame, *keys: str, also: Sequence[Column] = ()
) -> DataFrame:
    """Merge raw or already merged partial aggregates by vehicle, window and `keys`. `also` adds extra aggregates."""
    return partials.groupBy("vid", "window_start", *keys).agg(
        F.max("last_time").alias("last_time"),
        F.sum("speed_sum").alias("speed_sum"),
        F.sum("n_reports").alias("n_reports"),
        *also,
    )


def window_speed_sums(
    reports: DataFrame, window: SlidingWindow = TRAFFIC_WINDOW
) -> DataFrame:
    """Return the last report time and the sum of speeds per vehicle and sliding window."""
    return merge_window_partials(explode_window_partials(reports, window)).drop(
        "n_reports"
    )


def number_reports(
    reports: DataFrame, order_by: Sequence[str], prior_counts: DataFrame | None = None
) -> DataFrame:
    """Add a per-vehicle row number `seq_no`, starting at 1 or continuing from `prior_counts`."""
    bucketed = with_range_no(reports, ["vid", *order_by])
    return with_row_number(
        bucketed, ["vid"], order_by, "seq_no", part=RANGE_NO, counted=prior_counts
    ).drop(RANGE_NO)


def count_windows(numbered_reports: DataFrame, size: int, slide: int) -> DataFrame:
    """Return a count-based window of up to `size` reports ending at every `slide`-th report of each vehicle."""
    if size < 1 or slide < 1:
        raise ValueError(f"size and slide must be positive, got {size} and {slide}")

    def build_time_bounds(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - size, 0)
        return {
            "time1": F.min("time_s").over(frame),
            "time2": F.max("time_s").over(frame),
        }

    return (
        with_bounded_window_columns(
            numbered_reports, ["vid"], build_time_bounds, back=size - 1, tick="seq_no"
        )
        .where(col("seq_no") % slide == 0)
        .withColumn("n_reports", least("seq_no", lit(size)).cast("int"))
    )


def stationary_count_windows(
    reports: DataFrame, size: int = ACCIDENT_RULE.n_reports, slide: int = 1
) -> DataFrame:
    """Return count-based windows over each vehicle's stationary reports, ordered by event time."""
    stationary_reports = materialize(
        filter_stationary_reports(reports).select("report_id", "vid", "time_s")
    )
    numbered_reports = number_reports(stationary_reports, ["time_s", "report_id"])
    return count_windows(numbered_reports, size, slide).select(*COUNT_WINDOW_FIELDS)
