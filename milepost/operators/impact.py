"""Impact of accidents on nearby traffic. `accidents` is the output of `milepost.operators.stops.find_accidents`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from milepost.functions.arithmetic import span, as_long
from milepost.functions.road import is_moving, is_speeding, progress_m
from milepost.operators.stops import STOP_FIELDS
from milepost.plans.areas import (
    AREA_FIELDS,
    Grid,
    find_nearest_area_end,
    sum_points_in_areas,
)
from milepost.plans.joins import prefilter
from milepost.plans.prefix import with_preceding_max
from milepost.plans.timeline import BLOCK, time_block
from milepost.rules import ACCIDENT_RULE, METRES_PER_MILE, SPEED_LIMIT_MPH, AccidentRule
from milepost.schemas import CARRIAGEWAY_KEYS

WARNING_RANGE_M = 5 * METRES_PER_MILE
SLOWDOWN_RANGE_M = 2 * METRES_PER_MILE

# Length of the lookback window before an accident.
LOOKBACK_S = 300

_TILE_S = 300


def to_points(reports: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Convert reports to `milepost.plans.areas` points, with the x axis along their direction of travel."""
    return reports.select(
        *extra_cols,
        *CARRIAGEWAY_KEYS,
        "time_s",
        progress_m().alias("x"),
        col("vid").alias("owner"),
    )


def with_upstream_area(stops: DataFrame, range_m: int) -> DataFrame:
    """Add the owner and spatial bounds of the area extending `range_m` upstream of each stopped vehicle."""
    return stops.withColumns(
        {
            "x_from": progress_m() - range_m,
            "x_to": progress_m(),
            "area_owner": col("vid"),
        }
    )


def accident_warnings(
    accidents: DataFrame,
    reports: DataFrame,
    range_m: int = WARNING_RANGE_M,
    rule: AccidentRule = ACCIDENT_RULE,
) -> DataFrame:
    """Return a warning for each moving report with another vehicle's detected accident ahead, naming the nearest."""
    time_bounds = {"t_from": as_long("time1") + rule.span_s, "t_to": col("time2")}
    areas = (
        with_upstream_area(accidents, range_m)
        .withColumns(time_bounds)
        .select(*CARRIAGEWAY_KEYS, *AREA_FIELDS)
    )
    moving_points = to_points(reports.where(is_moving()), "report_id")
    return find_nearest_area_end(
        moving_points, areas, Grid(CARRIAGEWAY_KEYS, _TILE_S, range_m + 1)
    ).select(
        "report_id",
        col("owner").alias("vid"),
        "time_s",
        col("nearest.area_owner").alias("accident_vid"),
        span("x", "nearest.x_to").cast("int").alias("distance_m"),
    )


def accident_slowdown(
    accidents: DataFrame,
    reports: DataFrame,
    range_m: int = SLOWDOWN_RANGE_M,
    lookback_s: int = LOOKBACK_S,
) -> DataFrame:
    """Compute the count and mean speed of other vehicles' reports upstream of each accident, before and during it."""
    phases = array(
        _phase_struct("before", as_long("time1") - lookback_s, as_long("time1") - 1),
        _phase_struct("during", as_long("time1"), as_long("time2")),
    )
    areas = with_upstream_area(accidents, range_m).select("*", inline(phases))
    points = to_points(reports, lit(1).alias("n"), "spd")
    sums = sum_points_in_areas(
        points,
        areas,
        Grid(CARRIAGEWAY_KEYS, _TILE_S, range_m + 1),
        [*STOP_FIELDS, "phase"],
        ["n", "spd"],
    )

    def build_phase_aggregates(phase: str) -> list[Column]:
        n_reports, spd_sum = (
            F.sum(when(col("phase") == phase, col(name)).otherwise(0))
            for name in ("n", "spd")
        )
        return [
            n_reports.alias(f"n_{phase}"),
            try_divide(spd_sum, n_reports).alias(f"mph_{phase}"),
        ]

    return (
        sums.unionByName(accidents, allowMissingColumns=True)
        .groupBy(*STOP_FIELDS)
        .agg(*build_phase_aggregates("before"), *build_phase_aggregates("during"))
    )


def _phase_struct(name: str, t_from: Column, t_to: Column) -> Column:
    return struct(lit(name).alias("phase"), t_from.alias("t_from"), t_to.alias("t_to"))


def with_last_movement(
    stops: DataFrame,
    reports: DataFrame,
    limit_mph: int = SPEED_LIMIT_MPH,
    lookback_s: int = LOOKBACK_S,
) -> DataFrame:
    """Enrich rows that have `vid` and `time1` with the vehicle's last movement before that time.

    `last_time` and `last_spd` come from its latest moving report, regardless of age, and `was_speeding` indicates
    whether it exceeded the limit in the lookback window. This as-of join unions the lookup rows into the vehicle's
    timeline, one row per second, and uses a running maximum instead of a range join.
    """
    lookup_rows = stops.select(
        "vid", col("time1").alias("time_s"), lit(True).alias("asked")
    )
    moving_reports = prefilter(reports.where(is_moving()), stops.select("vid")).select(
        "vid", "time_s", "spd", "report_id"
    )
    timeline = (
        moving_reports.unionByName(lookup_rows, allowMissingColumns=True)
        .groupBy("vid", "time_s")
        .agg(
            max_by("spd", "report_id").alias("spd"),
            bool_or(is_speeding(limit_mph)).alias("sped"),
            bool_or("asked").alias("asked"),
        )
        .withColumn(BLOCK, time_block())
    )
    history_cols = {
        "moved": when(is_moving(), struct("time_s", "spd")),
        "sped_at": when(col("sped"), col("time_s")),
    }
    last_movements = (
        with_preceding_max(timeline, ["vid"], ["time_s"], history_cols, part=BLOCK)
        .where("asked")
        .select(
            "vid",
            col("time_s").alias("time1"),
            col("moved.time_s").alias("last_time"),
            col("moved.spd").alias("last_spd"),
            coalesce(span("sped_at", "time_s") <= lookback_s, lit(False)).alias(
                "was_speeding"
            ),
        )
    )
    return stops.join(last_movements, ["vid", "time1"]).select(
        *stops.columns, "last_time", "last_spd", "was_speeding"
    )
