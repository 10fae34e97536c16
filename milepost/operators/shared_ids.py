"""Split an id shared by multiple vehicles into one track per physical vehicle.

A vehicle reports at a fixed interval, and its speed gives the distance covered since its previous report. Each *fix*,
a distinct time and position of an id, therefore has an expected time and position for its predecessor. The nearest
candidate is found by sorting and binary search, never by pairwise comparison. If several fixes match the same
predecessor, the lowest-cost match is kept.
"""

import sys
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by, percentile_approx, struct

from milepost.functions.arithmetic import clamp, as_long
from milepost.functions.road import progress_m
from milepost.operators.accidents import accident_alerts
from milepost.operators.cleaning import FIX_KEYS, find_glitches
from milepost.operators.quality import POSITION_TOLERANCE_M, impossible_movements
from milepost.operators.zones import crossing_fines
from milepost.plans.chains import with_chain_head
from milepost.plans.joins import broadcast_if_small
from milepost.plans.stretches import (
    TimeBlockIndex,
    partition_with_overlap,
    with_block_search,
)
from milepost.plans.timeline import BLOCK, time_block
from milepost.rules import (
    ACCIDENT_RULE,
    CONTROL_ZONE,
    ENTRY_LANE,
    HOUR_S,
    JAM_MPH,
    MAX_PLAUSIBLE_MPH,
    MAX_REPORT_GAP_S,
    METRES_PER_MILE,
    REPORT_INTERVAL_S,
    AccidentRule,
    Zone,
)
from milepost.schemas import CARRIAGEWAY_KEYS, PLACE_KEYS
from milepost.sources.workspace import materialize

# The first pass links fixes that are exactly one interval apart and within this distance of the expected position.
EXACT_MATCH_TOLERANCE_M = 25

# The second pass links the remaining fixes, allowing for missing reports and up to this much clock skew.
MAX_CLOCK_SKEW_S = 2

_VEHICLE_CARRIAGEWAY_KEYS = ("vid", *CARRIAGEWAY_KEYS)
_DIRECTED_FIX_KEYS = (*_VEHICLE_CARRIAGEWAY_KEYS, "time_s", "x")

_MAX_GAP_S = MAX_REPORT_GAP_S + MAX_CLOCK_SKEW_S

# Pickle the predecessor search by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def split_shared_tracks(reports: DataFrame) -> DataFrame:
    """Add `is_glitch`, `is_shared` and `track_id`, so that `(vid, track_id)` identifies one physical vehicle.

    A glitch is an isolated outlier fix after which the track resumes. An id is shared if it still makes an impossible
    movement with its glitches excluded. For shared ids, `track_id` is the track's first `report_id`, and an unmatched
    fix forms its own track. For all other ids, `track_id` is 0 and `is_glitch` flags their glitches.
    """
    confirmed_ids = _find_confirmed_shared_ids(reports)
    remaining_reports = reports.join(
        broadcast_if_small(confirmed_ids), "vid", "left_anti"
    )
    candidate_reports = materialize(
        reports.join(
            broadcast_if_small(_find_ids_with_impossible_movements(remaining_reports)),
            "vid",
            "left_semi",
        )
    )
    glitches = broadcast_if_small(
        materialize(find_glitches(candidate_reports).withColumn("is_glitch", lit(True)))
    )
    shared_ids = broadcast_if_small(
        confirmed_ids.union(
            _find_ids_with_impossible_movements(
                candidate_reports.join(glitches, list(FIX_KEYS), "left_anti")
            )
        )
    )

    shared_reports = reports.join(shared_ids, "vid", "left_semi").withColumn(
        "x", progress_m()
    )
    shared_tracks = shared_reports.join(
        _assign_track_ids(shared_reports).hint("merge"), list(_DIRECTED_FIX_KEYS)
    )
    unshared_reports = reports.join(shared_ids, "vid", "left_anti").join(
        glitches, list(FIX_KEYS), "left"
    )
    return shared_tracks.selectExpr(
        *reports.columns, "false AS is_glitch", "true AS is_shared", "track_id"
    ).union(
        unshared_reports.selectExpr(*reports.columns, "is_glitch IS TRUE", "false", "0")
    )


def key_by_track(tracks: DataFrame) -> DataFrame:
    """Replace `vid` with a struct of `vid` and `track_id`, so that downstream operators group by track."""
    return tracks.withColumn("vid", struct("vid", "track_id"))


def attributed_crossing_fines(
    reports: DataFrame, zone: Zone = CONTROL_ZONE
) -> DataFrame:
    """Compute average-speed fines per physical vehicle.

    Under a shared id, two compliant vehicles at opposite ends of the zone look like one speeding vehicle, and steady
    traffic looks like one continuous crossing that hides every offence. Evaluating each track separately avoids both.
    """
    return track_fines(split_shared_tracks(reports), zone)


def track_fines(tracks: DataFrame, zone: Zone = CONTROL_ZONE) -> DataFrame:
    """Compute fines per track. Glitches are excluded so that an impossible jump cannot complete a crossing."""
    fines = crossing_fines(key_by_track(tracks.where("NOT is_glitch")), zone)
    return fines.select("vid.*", *CARRIAGEWAY_KEYS, "time1", "time2", "elapsed_s")


def attributed_accident_alerts(
    reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE
) -> DataFrame:
    """Compute count-based accident alerts per physical vehicle.

    Without splitting, vehicles that share an id and are stopped at the same time interrupt each other's runs of
    stationary reports, so neither raises an alert.
    """
    tracks = split_shared_tracks(reports).where("NOT is_glitch")
    return accident_alerts(key_by_track(tracks), rule).select(
        "vid.*", "time1", "time2", *PLACE_KEYS
    )


def _find_confirmed_shared_ids(reports: DataFrame) -> DataFrame:
    """Return the ids seen on multiple highways in the reporting interval at the median event time, ignoring glitches.

    These ids must be shared, which avoids running jump and glitch detection on all reports of the highest-volume ids.
    """
    offset_s = as_long("time_s") - (
        reports.agg(percentile_approx("time_s", 0.5, 100)).first()[0] or 0
    )
    context_reports = reports.where(
        offset_s.between(-MAX_REPORT_GAP_S, REPORT_INTERVAL_S + MAX_REPORT_GAP_S)
    )
    return materialize(
        reports.where(offset_s.between(0, REPORT_INTERVAL_S - 1))
        .join(find_glitches(context_reports), list(FIX_KEYS), "left_anti")
        .groupBy("vid")
        .agg((F.min("xway") != F.max("xway")).alias("is_shared"))
        .where("is_shared")
        .select("vid")
    )


def _find_ids_with_impossible_movements(reports: DataFrame) -> DataFrame:
    return materialize(impossible_movements(reports).select("vid"))


def _assign_track_ids(shared_reports: DataFrame) -> DataFrame:
    """Assign a `track_id` to every fix."""
    fixes = (
        shared_reports.dropna(subset=_DIRECTED_FIX_KEYS)
        .groupBy(*_DIRECTED_FIX_KEYS)
        .agg(
            F.min("report_id").alias("node"),
            clamp(max_by("spd", "report_id"), 0, MAX_PLAUSIBLE_MPH).alias("spd"),
            coalesce(max_by("lane", "report_id") != ENTRY_LANE, lit(False)).alias(
                "under_way"
            ),
        )
    )
    # The overlap must cover the fixes competing for a predecessor, and all of their other candidate predecessors.
    partitioned_fixes = partition_with_overlap(
        fixes, _VEHICLE_CARRIAGEWAY_KEYS, back=2 * _MAX_GAP_S, ahead=_MAX_GAP_S
    )
    linked = with_block_search(
        partitioned_fixes,
        _VEHICLE_CARRIAGEWAY_KEYS,
        "x",
        _find_parents,
        "parent bigint",
    )
    linked = linked.select(
        *_DIRECTED_FIX_KEYS, "node", "parent", time_block().alias(BLOCK)
    )
    return with_chain_head(linked, [*_VEHICLE_CARRIAGEWAY_KEYS, BLOCK]).selectExpr(
        *_DIRECTED_FIX_KEYS, "head AS track_id"
    )


def _find_parents(fixes: TimeBlockIndex) -> pa.Array:
    """Return the `node` of each fix's predecessor, or null if it has none."""
    node, spd, is_past_entry = (
        fixes.rows[name].to_numpy() for name in ("node", "spd", "under_way")
    )
    row_idx = np.arange(len(node))
    parent = np.full(len(node), -1)
    has_no_child = np.ones(len(node), bool)
    later, earlier = _match_fixes(
        fixes, row_idx, spd, row_idx, [REPORT_INTERVAL_S], EXACT_MATCH_TOLERANCE_M
    )
    parent[later], has_no_child[earlier] = earlier, False

    unmatched = row_idx[is_past_entry & (parent < 0)]
    # A vehicle that has just crashed reports zero speed although it moved for most of the interval, so also try JAM_MPH.
    stopped = unmatched[spd[unmatched] == 0]
    unmatched, speeds = np.append(unmatched, stopped), np.append(
        spd[unmatched], np.full(len(stopped), JAM_MPH)
    )
    gaps_s = [
        gap_s + skew_s
        for gap_s in range(REPORT_INTERVAL_S, MAX_REPORT_GAP_S + 1, REPORT_INTERVAL_S)
        for skew_s in range(-MAX_CLOCK_SKEW_S, MAX_CLOCK_SKEW_S + 1)
    ]
    later, earlier = _match_fixes(
        fixes,
        unmatched,
        speeds,
        row_idx[has_no_child],
        gaps_s,
        2 * POSITION_TOLERANCE_M,
    )
    parent[later] = earlier
    return pa.array(node[parent], pa.int64(), mask=parent < 0)


def _match_fixes(
    fixes: TimeBlockIndex,
    later: np.ndarray,
    spd: np.ndarray,
    earlier: np.ndarray,
    gaps_s: Sequence[int],
    tolerance_m: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Match `later` to `earlier` rows one-to-one over any of `gaps_s`, allowing `tolerance_m` of error per interval."""
    node = fixes.rows["node"].to_numpy()
    time_s = fixes.seconds[fixes.second_no]
    candidate_keys = fixes.order[earlier]
    links = []
    for gap_s in gaps_s:
        n_intervals = round(gap_s / REPORT_INTERVAL_S)
        expected_time_s = time_s[later] - gap_s
        expected_x = (
            fixes.x[later]
            - spd * (METRES_PER_MILE / HOUR_S) * n_intervals * REPORT_INTERVAL_S
        )
        insert_idx = candidate_keys.searchsorted(
            fixes.place(
                fixes.seconds.searchsorted(expected_time_s), np.ceil(expected_x)
            )
        )
        for candidate in (
            earlier.take(insert_idx + offset, mode="clip") for offset in (-1, 0)
        ):
            error_m = abs(fixes.x[candidate] - expected_x)
            is_match = (time_s[candidate] == expected_time_s) & (
                error_m <= n_intervals * tolerance_m
            )
            # Penalise each second of deviation from the reporting interval as a few metres of position error.
            links.append(
                (
                    later[is_match],
                    candidate[is_match],
                    error_m[is_match] + 3 * abs(gap_s - REPORT_INTERVAL_S),
                )
            )
    child, parent, cost = map(np.concatenate, zip(*links))

    best_links = np.arange(len(cost))
    for source, target in ((child, parent), (parent, child)):
        best_links = best_links[
            np.lexsort((node[target[best_links]], cost[best_links], source[best_links]))
        ]
        best_links = best_links[np.diff(source[best_links], prepend=-1) != 0]
    return child[best_links], parent[best_links]
