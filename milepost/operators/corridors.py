"""Time-dependent travel times along a corridor.

A journey crosses each segment at that segment's speed in the minute of arrival, so every step depends on the previous
one. Using joins would shuffle all journeys once per mile. Instead, the cells of each carriageway and day go to one
task, which builds a grid of at most 100 segments by a day of minutes and simulates all journeys in a vectorised pass.
"""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from milepost.functions.arithmetic import bucket, buckets_between
from milepost.functions.road import heading
from milepost.operators.segments import CELL_KEYS, aggregate_minute_cells
from milepost.rules import (
    CREEP_MPH,
    DAY_S,
    FIRST_SEG,
    FREE_FLOW_MPH,
    HOUR_S,
    LAST_SEG,
    MINUTE_S,
)
from milepost.schemas import CARRIAGEWAY_KEYS

_DAY_MINUTES = DAY_S // MINUTE_S
_MAX_MINUTES_PER_MILE = HOUR_S // CREEP_MPH // MINUTE_S

# Pickle the simulation code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def corridor_travel_times(reports: DataFrame, n_segs: int = 10) -> DataFrame:
    """Compute the travel time and observed segment count over `n_segs` miles from each cell with enough road ahead."""
    # 3600 / mean speed, using integer ceiling division so that floating-point error cannot add a second.
    clamped_spd_sum = f"greatest(spd_sum, {CREEP_MPH} * n_reports)"
    seconds_per_mile = expr(
        f"({HOUR_S} * n_reports + {clamped_spd_sum} - 1) div {clamped_spd_sum}"
    )
    on_road_reports = reports.where(col("seg").between(FIRST_SEG, LAST_SEG))
    ends_in_bounds = (col("seg") + heading() * (n_segs - 1)).between(
        FIRST_SEG, LAST_SEG
    )
    # Replicate a cell into the previous day's group if that day's slowest journey can still reach it.
    days = buckets_between(
        col("minute_no") - n_segs * _MAX_MINUTES_PER_MILE, "minute_no", _DAY_MINUTES
    )
    cells = (
        aggregate_minute_cells(on_road_reports)
        .select(
            *CELL_KEYS,
            seconds_per_mile.alias("mile_s"),
            heading().alias("heading"),
            explode(days).alias("day"),
        )
        .withColumn(
            "departs",
            ends_in_bounds & (col("day") == bucket("minute_no", _DAY_MINUTES)),
        )
    )
    schema = f"{cells.select(*CELL_KEYS).schema.toDDL()}, travel_s int, n_observed int"
    return cells.groupBy(*CARRIAGEWAY_KEYS, "day").applyInArrow(
        lambda group: _simulate_journeys(group, n_segs), schema
    )


def _simulate_journeys(cells: pa.Table, n_segs: int) -> pa.Table:
    minute, seg, step, is_origin = (
        cells[name].to_numpy() for name in ("minute_no", "seg", "heading", "departs")
    )
    minute = minute - minute.min()
    seconds_per_mile = np.zeros(
        (minute.max() + 1 + n_segs * _MAX_MINUTES_PER_MILE, LAST_SEG + 1),
        dtype=np.int32,
    )
    seconds_per_mile[minute, seg] = cells["mile_s"].to_numpy()

    minute = minute[is_origin]
    seg = seg[is_origin]
    step = step[is_origin]
    travel_s, n_observed = np.zeros((2, len(seg)), dtype=np.int32)
    for mile in range(n_segs):
        observed_s = seconds_per_mile[minute + travel_s // MINUTE_S, seg + step * mile]
        travel_s += np.where(observed_s > 0, observed_s, HOUR_S // FREE_FLOW_MPH)
        n_observed += observed_s > 0
    journeys = cells.filter(is_origin).select(CELL_KEYS)
    return journeys.append_column("travel_s", [travel_s]).append_column(
        "n_observed", [n_observed]
    )
