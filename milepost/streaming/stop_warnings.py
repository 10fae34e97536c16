"""Generate streaming warnings for fast vehicles that are approaching stationary vehicles.

Each micro-batch is matched against recent reports with a batch join. A stream-stream join could not split a
skewed grid cell, such as a large pile-up, and would need several state lookups per row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    when,
)

from milepost.functions.arithmetic import buckets_between, span, as_long
from milepost.functions.road import is_complete, is_speeding, is_stationary
from milepost.operators.impact import to_points, with_upstream_area
from milepost.plans.areas import AREA_FIELDS, Grid, pairs_inside
from milepost.rules import METRES_PER_MILE, MINUTE_S, REPORT_INTERVAL_S
from milepost.schemas import CARRIAGEWAY_KEYS
from milepost.sources.ledger import Step, Table
from milepost.sources.workspace import materialize
from milepost.streaming.traffic import LATENESS_S

# Vehicles faster than this are warned.
WARNING_THRESHOLD_MPH = 60

# A stationary report triggers warnings until the vehicle's next report is due.
_VALID_S = REPORT_INTERVAL_S - 1

STOP_WARNINGS = Table(
    "stop_warnings",
    "report_id bigint, stopped_report_id bigint, vid bigint, stopped_vid bigint, time_s int, distance_m int",
)
_REPORT_SCHEMA = (
    "report_id bigint, vid bigint, time_s int, spd int, xway bigint, dir int, pos int"
)
LATE_REPORTS = Table("late_reports", _REPORT_SCHEMA)

_TIME_BUCKET_S = 10 * MINUTE_S
_RECENT_REPORTS = Table(
    "recent_reports", _REPORT_SCHEMA, partition=f"floor(time_s / {_TIME_BUCKET_S})"
)


def update_stop_warnings(
    step: Step,
    batch: DataFrame,
    threshold_mph: int = WARNING_THRESHOLD_MPH,
    max_distance_m: int = METRES_PER_MILE,
    lateness_s: int = LATENESS_S,
) -> None:
    """Append a warning per pair of a fast report and another vehicle's stationary report up to `max_distance_m` ahead.

    A pair is written when its second report arrives. A fast or stationary report more than `lateness_s` behind one in
    an earlier batch goes to `LATE_REPORTS` instead, and is counted in `step.notes["n_late"]`. On-time reports are
    retained while a match can still arrive, in time buckets that are read only when a new report is within range.
    """
    metadata = step.notes
    max_time_s = step.notes.get("high_s")
    is_late = coalesce(as_long("time_s") + lateness_s < lit(max_time_s), lit(False))
    reports = materialize(
        LATE_REPORTS.conform(
            batch.where(is_complete() & (is_speeding(threshold_mph) | is_stationary()))
        )
    )
    candidate_buckets = when(
        ~is_late,
        buckets_between(
            as_long("time_s") - _VALID_S, as_long("time_s") + _VALID_S, _TIME_BUCKET_S
        ),
    )
    metadata["high_s"], n_late, bucket_ids = reports.agg(
        greatest(F.max("time_s"), lit(max_time_s)),
        count_if(is_late),
        flatten(collect_set(candidate_buckets)),
    ).first()
    metadata["n_late"] = metadata.get("n_late", 0) + n_late
    if n_late:
        step.write(LATE_REPORTS, reports.where(is_late))
    if not bucket_ids:
        return

    new_reports = reports.where(~is_late)
    old_reports = step.ledger.entries(_RECENT_REPORTS, set(bucket_ids))
    step.write(
        STOP_WARNINGS,
        _find_new_warnings(new_reports, old_reports, threshold_mph, max_distance_m),
    )
    retention_cutoff_s = metadata["high_s"] - lateness_s - _VALID_S
    expired_buckets = {
        bucket_id
        for bucket_id in step.ledger.partitions(_RECENT_REPORTS)
        if bucket_id < retention_cutoff_s // _TIME_BUCKET_S
    }
    step.clear(_RECENT_REPORTS, expired_buckets)
    step.write(_RECENT_REPORTS, new_reports.where(col("time_s") >= retention_cutoff_s))


def _find_new_warnings(
    new_reports: DataFrame,
    old_reports: DataFrame,
    threshold_mph: int,
    max_distance_m: int,
) -> DataFrame:
    """Join new fast reports to all stationary ones, and old fast reports to new ones only, via join key `meeting`."""

    def with_join_keys(reports: DataFrame, *key_values: str) -> DataFrame:
        return reports.withColumn("meeting", explode(lit(list(key_values))))

    fast_reports = (
        with_join_keys(new_reports, "new fast")
        .union(with_join_keys(old_reports, "old fast"))
        .where(is_speeding(threshold_mph))
    )
    stationary_reports = (
        with_join_keys(new_reports, "new fast", "old fast")
        .union(with_join_keys(old_reports, "new fast"))
        .where(is_stationary())
    )
    warning_areas = (
        with_upstream_area(stationary_reports, max_distance_m)
        .withColumns({"t_from": col("time_s"), "t_to": as_long("time_s") + _VALID_S})
        .selectExpr(
            "meeting", *CARRIAGEWAY_KEYS, *AREA_FIELDS, "report_id AS stopped_report_id"
        )
    )
    grid = Grid(
        ["meeting", *CARRIAGEWAY_KEYS], 2 * REPORT_INTERVAL_S, 2 * max_distance_m
    )
    return pairs_inside(
        to_points(fast_reports, "report_id", "meeting"), warning_areas, grid
    ).withColumns(
        {
            "vid": col("owner"),
            "stopped_vid": col("area_owner"),
            "distance_m": span("x", "x_to"),
        }
    )
