"""Report cleaning: separate valid reports from error codes, superseded resends and position glitches.

No rule assumes that an id identifies a single vehicle, so vehicles that share an id keep all their reports.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, when

from milepost.functions.arithmetic import bucket
from milepost.operators.quality import (
    POSITION_TOLERANCE_M,
    MAX_SPEED_M_PER_S,
    out_of_range_checks,
)
from milepost.plans.stretches import (
    TimeBlockIndex,
    partition_with_overlap,
    with_block_search,
)
from milepost.plans.timeline import BLOCK
from milepost.rules import MAX_REPORT_GAP_S, METRES_PER_MILE
from milepost.schemas import REPORT_FIELDS

KEPT = "kept"

# A position fix is a distinct time and position of an id on a highway.
FIX_KEYS = ("vid", "xway", "time_s", "pos")

_VEHICLE_HIGHWAY_KEYS = ("vid", "xway")

# Pickle the glitch detection code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def classify_reports(reports: DataFrame, among: DataFrame | None = None) -> DataFrame:
    """Add an `outcome` column with the first of the following labels that applies to each report.

    `missing`: a field other than `seg` is null. `out_of_range`: a field holds an error code. `superseded`: a later
    report with the same id, second and carriageway is within the position tolerance. `glitch`: see `find_glitches`.
    All other reports are labelled `KEPT`.

    Reports are compared against `among`, which must contain all of `reports` and defaults to `reports`. Each input
    is scanned once.
    """
    feed = reports if among is None else among
    is_missing = greatest(*(isnull(name) for name in REPORT_FIELDS if name != "seg"))
    validation_error = when(is_missing, "missing").when(
        greatest(*out_of_range_checks().values()), "out_of_range"
    )
    position_window = Window.partitionBy(
        *_VEHICLE_HIGHWAY_KEYS, BLOCK, "time_s", "dir"
    ).orderBy("pos")
    tolerance_window = position_window.rangeBetween(
        -POSITION_TOLERANCE_M, POSITION_TOLERANCE_M
    )
    fixes = (
        feed.where(validation_error.isNull())
        .groupBy(*FIX_KEYS, "dir")
        .agg(F.max("report_id").alias("report_id"))
    )
    latest_fixes = (
        _partition_fixes(fixes)
        .withColumn("last_id", F.max("report_id").over(tolerance_window))
        .where("report_id = last_id")
        .select("report_id", *FIX_KEYS, BLOCK)
    )
    fix_outcome = when(col("is_glitch"), "glitch").otherwise(KEPT)
    classified_fixes = _flag_glitches(latest_fixes).select(
        "report_id", fix_outcome.alias("verdict")
    )
    return (
        reports.join(classified_fixes.hint("merge"), "report_id", "left")
        .withColumn("outcome", coalesce(validation_error, "verdict", lit("superseded")))
        .drop("verdict")
    )


def seg_from_position() -> Column:
    """Derive a report's segment from its position."""
    return bucket("pos", METRES_PER_MILE).cast("int")


def find_glitches(reports: DataFrame) -> DataFrame:
    """Return the fixes that are compatible with no other fix but occur strictly between two compatible fixes.

    Two fixes are compatible if one vehicle could have produced both within `MAX_REPORT_GAP_S`. Each fix needs at most
    one binary search per second in that range, so the cost is not quadratic in the number of a shared id's reports.
    """
    fixes = reports.select(*FIX_KEYS).dropna().distinct()
    return _flag_glitches(_partition_fixes(fixes)).where("is_glitch").select(*FIX_KEYS)


def _partition_fixes(fixes: DataFrame) -> DataFrame:
    return partition_with_overlap(
        fixes, _VEHICLE_HIGHWAY_KEYS, back=MAX_REPORT_GAP_S, ahead=MAX_REPORT_GAP_S
    )


def _flag_glitches(partitioned_fixes: DataFrame) -> DataFrame:
    return with_block_search(
        partitioned_fixes, _VEHICLE_HIGHWAY_KEYS, "pos", _is_glitch, "is_glitch boolean"
    )


def _is_glitch(fixes: TimeBlockIndex) -> pa.Array:
    seconds = fixes.seconds
    second_idx = fixes.second_no
    earliest_idx = _farthest_compatible_second(
        fixes, seconds.searchsorted(seconds - MAX_REPORT_GAP_S)
    )
    latest_idx = _farthest_compatible_second(
        fixes, seconds.searchsorted(seconds + MAX_REPORT_GAP_S, "right") - 1
    )
    preceding_max_idx = np.maximum.accumulate(np.append(0, latest_idx))[
        second_idx.searchsorted(second_idx)
    ]
    return pa.array((earliest_idx == latest_idx) & (preceding_max_idx > second_idx))


def _farthest_compatible_second(
    fixes: TimeBlockIndex, search_bounds: np.ndarray
) -> np.ndarray:
    """For each fix, return the index of the farthest second with a compatible fix, or of its own if there is none.

    `search_bounds` holds, for each distinct second, the index of the farthest second to search.
    """
    second_idx = fixes.second_no
    candidate_idx = search_bounds[fixes.second_no]
    pending = np.flatnonzero(candidate_idx != second_idx)
    while len(pending):
        gap_s = abs(
            fixes.seconds[candidate_idx[pending]] - fixes.seconds[second_idx[pending]]
        )
        radius_m = POSITION_TOLERANCE_M + MAX_SPEED_M_PER_S * gap_s
        sort_key = fixes.place(candidate_idx[pending], fixes.x[pending])
        lo = fixes.order.searchsorted(sort_key - radius_m)
        hi = fixes.order.searchsorted(sort_key + radius_m, "right")
        pending = pending[lo == hi]
        candidate_idx[pending] += np.sign(second_idx[pending] - candidate_idx[pending])
        pending = pending[candidate_idx[pending] != second_idx[pending]]
    return candidate_idx
