"""Measuring the untangling of shared ids: hide all ids, fine the recovered tracks, and compare with the known fines."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, min_by

from milepost.functions.arithmetic import span, as_long
from milepost.operators.quality import POSITION_TOLERANCE_M, MAX_SPEED_M_PER_S
from milepost.operators.shared_ids import split_shared_tracks, track_fines
from milepost.operators.zones import crossing_fines, filter_zone_reports
from milepost.plans.joins import prefilter
from milepost.plans.timeline import with_bounded_window_columns
from milepost.rules import CONTROL_ZONE, REPORT_INTERVAL_S, Zone
from milepost.schemas import CARRIAGEWAY_KEYS
from milepost.sources.workspace import materialize

_FINE_KEYS = ("vid", *CARRIAGEWAY_KEYS, "time1")


def backtest_attribution(reports: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """For each fined crossing, how many fines it got with the ids known (`n_known`) and hidden (`n_blind`).

    A blind fine goes to the true id of its earliest report.
    """
    hidden = reports.withColumns({"true_vid": col("vid"), "vid": lit(0).cast("long")})
    inside = materialize(filter_zone_reports(split_shared_tracks(hidden), zone))
    senders = inside.groupBy(
        "track_id", *CARRIAGEWAY_KEYS, col("time_s").alias("time1")
    ).agg(min_by("true_vid", "report_id").alias("vid"))
    blind = (
        track_fines(inside, zone)
        .drop("vid")
        .join(senders, ["track_id", *CARRIAGEWAY_KEYS, "time1"])
    )
    return (
        crossing_fines(reports, zone)
        .selectExpr(*_FINE_KEYS, "true AS is_known")
        .union(blind.selectExpr(*_FINE_KEYS, "false"))
        .groupBy(*_FINE_KEYS)
        .agg(
            count_if("is_known").alias("n_known"),
            count_if(~col("is_known")).alias("n_blind"),
        )
    )


def backtest_summary(backtest: DataFrame, reports: DataFrame) -> DataFrame:
    """One row with `n_found`, `n_missed` and `n_false`, over the ids that are evidently one vehicle each."""
    of_fined_ids = prefilter(reports, backtest.select("vid").distinct())
    return backtest.join(
        _find_ambiguous_ids(of_fined_ids), "vid", "left_anti"
    ).selectExpr(
        "count_if(n_known > 0 AND n_blind > 0) AS n_found",
        "count_if(n_blind = 0) AS n_missed",
        "count_if(n_known = 0) AS n_false",
    )


def _find_ambiguous_ids(reports: DataFrame) -> DataFrame:
    """The ids that within one reporting interval change highway or move farther than any vehicle can."""
    extremes = {
        f"{end.__name__}_{name}": (end, name)
        for end in (F.min, F.max)
        for name in ("xway", "pos")
    }

    def recently(seconds: WindowSpec) -> dict[str, Column]:
        interval = seconds.rangeBetween(-REPORT_INTERVAL_S, 0)
        return {
            column: end(column).over(interval) for column, (end, _) in extremes.items()
        }

    seconds = reports.groupBy("vid", as_long("time_s").alias("time_s")).agg(
        *(end(name).alias(column) for column, (end, name) in extremes.items())
    )
    too_far = (
        span("min_pos", "max_pos")
        > POSITION_TOLERANCE_M + MAX_SPEED_M_PER_S * REPORT_INTERVAL_S
    )
    intervals = with_bounded_window_columns(
        seconds, ["vid"], recently, back=REPORT_INTERVAL_S
    )
    return (
        intervals.where((col("min_xway") != col("max_xway")) | too_far)
        .select("vid")
        .distinct()
    )
