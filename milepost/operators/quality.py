"""Data quality checks for the assumptions behind fines and alerts. Reports may contain nulls unless noted."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from milepost.functions.arithmetic import bucket, span
from milepost.functions.road import is_complete
from milepost.plans.prefix import RANGE_NO, with_preceding_max, with_range_no
from milepost.plans.steps import aggregate_consecutive_pairs
from milepost.plans.timeline import BLOCK, Measure, time_block
from milepost.rules import (
    EASTBOUND,
    ENTRY_LANE,
    EXIT_LANE,
    LAST_POS_M,
    MAX_PLAUSIBLE_MPH,
    MAX_REPORT_GAP_S,
    METRES_PER_MILE,
    REPORT_INTERVAL_S,
    WESTBOUND,
)

# The maximum plausible distance is the position tolerance plus the distance covered at the maximum speed.
POSITION_TOLERANCE_M = 200
MAX_SPEED_M_PER_S = 70

WHAT_IF_LATENESS_S = (0, 30, 120, 300, 600, 1200, 3600, 86400)

_VERSIONED_FIELDS = ("spd", "xway", "lane", "dir", "seg", "pos")


def out_of_range_checks() -> dict[str, Column]:
    """Return an out-of-range predicate for each field with a fixed range. A null field evaluates to null."""
    return {
        "time": col("time_s") < 0,
        "speed": ~col("spd").between(0, MAX_PLAUSIBLE_MPH),
        "lane": ~col("lane").between(ENTRY_LANE, EXIT_LANE),
        "direction": ~col("dir").isin(EASTBOUND, WESTBOUND),
        "position": ~col("pos").between(0, LAST_POS_M),
    }


def audit_deliveries(reports: DataFrame) -> DataFrame:
    """Count total and failed rows per delivery and check. Only the `missing` check fails on nulls."""
    checks = {
        "missing": ~is_complete(),
        **out_of_range_checks(),
        "segment": col("seg") != bucket("pos", METRES_PER_MILE),
    }
    results = (
        struct(
            lit(name).alias("check_name"),
            count("*").alias("n_rows"),
            count_if(failed).alias("n_failed"),
        )
        for name, failed in checks.items()
    )
    return (
        reports.groupBy("delivery")
        .agg(array(*results).alias("results"))
        .select("delivery", inline("results"))
    )


def find_resent_reports(reports: DataFrame) -> DataFrame:
    """Return each duplicated `(vid, time_s)` key, with its version count and the fields that differ."""

    def name_if_changed(name: str) -> Column:
        is_partly_null = count(name).between(1, count("*") - 1)
        return when((F.min(name) != F.max(name)) | is_partly_null, name)

    versions = (
        reports.where("vid IS NOT NULL AND time_s IS NOT NULL")
        .groupBy("vid", "time_s", *_VERSIONED_FIELDS)
        .agg(
            count("*").alias("n_rows"),
            F.min("report_id").alias("first_id"),
            F.max("report_id").alias("last_id"),
        )
    )
    return (
        versions.groupBy("vid", "time_s")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_versions"),
            F.min("first_id").alias("first_report_id"),
            F.max("last_id").alias("last_report_id"),
            array_compact(array(*map(name_if_changed, _VERSIONED_FIELDS))).alias(
                "changed_fields"
            ),
        )
        .where(col("n_rows") > 1)
    )


def _with_high_watermark(reports: DataFrame) -> DataFrame:
    """Return each timestamped report with the maximum event time that arrived before it and its lag behind that."""
    timestamped = reports.where("time_s IS NOT NULL").select(
        "report_id", "vid", "time_s"
    )
    partitioned = with_range_no(timestamped, ["report_id"])
    with_watermark = with_preceding_max(
        partitioned, [], ["report_id"], {"high_time": col("time_s")}, part=RANGE_NO
    )
    return with_watermark.select(
        *timestamped.columns, "high_time", span("time_s", "high_time").alias("behind_s")
    )


def out_of_order_reports(reports: DataFrame) -> DataFrame:
    """Return the reports that arrived after one with a later event time, across all vehicles, with their lag."""
    return _with_high_watermark(reports).where(col("behind_s") > 0)


def lateness_what_if(
    reports: DataFrame, thresholds_s: Sequence[int] = WHAT_IF_LATENESS_S
) -> DataFrame:
    """For each allowed lateness threshold, count the timestamped reports that exceed it and the vehicles affected.

    This is an upper bound on what a stream with that watermark delay can drop, regardless of micro-batch boundaries.
    """
    vehicle_counts = (
        _with_high_watermark(reports)
        .groupBy("vid")
        .agg(
            count("*").alias("n"),
            *(count_if(col("behind_s") > s).alias(f"over_{s}") for s in thresholds_s),
        )
    )
    outcomes = (
        struct(
            lit(threshold_s).alias("lateness_s"),
            zeroifnull(F.sum(f"over_{threshold_s}")).alias("n_too_late"),
            count(when(col(f"over_{threshold_s}") > 0, col("vid"))).alias("n_vehicles"),
            (F.sum(f"over_{threshold_s}") / F.sum("n")).alias("late_share"),
        )
        for threshold_s in thresholds_s
    )
    return vehicle_counts.agg(array(*outcomes).alias("outcomes")).select(
        inline("outcomes")
    )


def reporting_cadence(
    reports: DataFrame, interval_s: int = REPORT_INTERVAL_S
) -> DataFrame:
    """Count each vehicle's gaps between distinct times by type (regular, short, long, break) and find the longest."""

    def build_gap_measures(prev_row: Column, curr_row: Column) -> dict[str, Measure]:
        gap_s = span(prev_row["time_s"], curr_row["time_s"])
        conditions = {
            "n_regular": gap_s == interval_s,
            "n_short": gap_s < interval_s,
            "n_long": gap_s.between(interval_s + 1, MAX_REPORT_GAP_S),
            "n_breaks": gap_s > MAX_REPORT_GAP_S,
        }
        return {name: _count_if_measure(cond) for name, cond in conditions.items()} | {
            "longest_gap_s": (gap_s, F.max)
        }

    times = (
        reports.where("vid IS NOT NULL AND time_s IS NOT NULL")
        .select("vid", "time_s")
        .distinct()
    )
    cadence = aggregate_consecutive_pairs(
        times.withColumn(BLOCK, time_block()),
        ["vid"],
        ["time_s"],
        build_gap_measures,
        part=BLOCK,
    )
    return cadence.withColumnRenamed("n_rows", "n_times")


def impossible_movements(reports: DataFrame) -> DataFrame:
    """Return the ids that move between highways or along one faster than a vehicle can. Requires non-null fields."""

    def build_jump_measures(prev_row: Column, curr_row: Column) -> dict[str, Measure]:
        gap_s = span(prev_row["time_s"], curr_row["time_s"])
        exceeds_max_distance = (
            F.abs(span(prev_row["pos"], curr_row["pos"]))
            > POSITION_TOLERANCE_M + MAX_SPEED_M_PER_S * gap_s
        )
        is_jump = when(
            prev_row["xway"] == curr_row["xway"], exceeds_max_distance
        ).otherwise(gap_s < REPORT_INTERVAL_S)
        jump_s = when(is_jump, curr_row["time_s"])
        return {
            "n_jumps": _count_if_measure(is_jump),
            "first_jump_s": (jump_s, F.min),
            "last_jump_s": (jump_s, F.max),
        }

    order_cols = ["time_s", "xway", "pos"]
    fixes = with_range_no(
        reports.select("vid", *order_cols), ["vid", *order_cols]
    ).distinct()
    return (
        aggregate_consecutive_pairs(
            fixes, ["vid"], order_cols, build_jump_measures, part=RANGE_NO
        )
        .where(col("n_jumps") > 0)
        .withColumnRenamed("n_rows", "n_entries")
    )


def _count_if_measure(condition: Column) -> Measure:
    return when(condition, 1).otherwise(0), F.sum
