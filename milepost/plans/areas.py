"""Spatiotemporal range joins between points and the rectangular areas that contain them, without a cross join.

Points have `time_s`, `x` and an `owner`. Areas have the inclusive bounds `t_from`, `t_to`, `x_from` and `x_to`, and
an `area_owner`. A point never matches an area with the same owner, so a vehicle is not counted as its own traffic.

Both sides are partitioned into grid tiles. In sparse tiles (few areas), points and areas are compared pairwise.
That would be quadratic in dense tiles, so each function uses a different, equivalent strategy for them.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    desc,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from milepost.functions.arithmetic import bucket, buckets_between, as_long
from milepost.plans.groups import get_top_k_per_key
from milepost.plans.joins import broadcast_if_small, skew_safe_join, salted_join
from milepost.sources.workspace import materialize

AREA_FIELDS = ("t_from", "t_to", "x_from", "x_to", "area_owner")

# Up to this many areas per tile, pairwise comparison is cheaper than a sort-based sweep.
MAX_AREAS_COMPARED = 256

# The threshold is higher when the pairs are the output, since many of the comparisons are needed anyway.
MAX_AREAS_PAIRED = 4096

# The sweep sums whole time buckets (strips) of this many seconds, and single seconds only at an area's time bounds.
_STRIP_S = 16
_WHOLE_STRIP = -1

_IS_INSIDE = "time_s BETWEEN t_from AND t_to AND x BETWEEN x_from AND x_to"
_OWNERS_DIFFER = "owner != area_owner"


@dataclass(frozen=True)
class Grid:
    """A grid with tiles of `tile_s` seconds by `tile_m` metres, partitioned by `keys`."""

    keys: Sequence[str]
    tile_s: int
    tile_m: int

    @property
    def tile(self) -> list[str]:
        """The key columns that identify a tile."""
        return [*self.keys, "tile_t", "tile_x"]

    def place(self, points: DataFrame) -> DataFrame:
        """Add tile coordinates to each point."""
        return points.withColumns(
            {
                "tile_t": bucket("time_s", self.tile_s),
                "tile_x": bucket("x", self.tile_m),
            }
        )

    def cover(self, areas: DataFrame) -> DataFrame:
        """Explode each area into one row per overlapping tile, clipping its time range to the tile."""
        tile_start = col("tile_t") * self.tile_s
        return (
            areas.withColumn(
                "tile_t", explode(buckets_between("t_from", "t_to", self.tile_s))
            )
            .withColumn(
                "tile_x", explode(buckets_between("x_from", "x_to", self.tile_m))
            )
            .withColumn("t_from", greatest("t_from", tile_start))
            .withColumn("t_to", least("t_to", tile_start + (self.tile_s - 1)))
        )

    def split(
        self, tiled_areas: DataFrame, threshold: int
    ) -> tuple[DataFrame, DataFrame | None]:
        """Split areas into `(sparse, dense)` by area count per tile. `dense` is None if no tile exceeds `threshold`."""
        dense = (
            tiled_areas.groupBy(*self.tile)
            .count()
            .where(col("count") > threshold)
            .select(*self.tile)
        )
        if dense.isEmpty():
            return tiled_areas, None
        dense = broadcast_if_small(materialize(dense))
        return tiled_areas.join(dense, self.tile, "left_anti"), tiled_areas.join(
            dense, self.tile, "left_semi"
        )

    def compare(self, points: DataFrame, tiled_areas: DataFrame) -> DataFrame:
        """Join tiled points to the tiled areas that contain them, salting tiles with many points."""
        return skew_safe_join(
            points, tiled_areas, self.tile, spread_by=points.columns, how="inner"
        ).where(_IS_INSIDE)

    def near(self, points: DataFrame, tiled_areas: DataFrame) -> DataFrame:
        """Filter tiled points to those that share a tile with an area."""
        return points.join(
            broadcast_if_small(tiled_areas.select(*self.tile).distinct()),
            self.tile,
            "left_semi",
        )


def pairs_inside(points: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Join each point to every matching area, for callers that need the individual pairs.

    In dense tiles, only distinct area bounds and point coordinates are compared, and salted joins build the pairs.
    """
    points = grid.place(points)
    sparse, dense = grid.split(grid.cover(areas), MAX_AREAS_PAIRED)
    pairs = grid.compare(points, sparse)
    if dense is not None:
        area_keys = [*grid.tile, "t_from", "t_to", "x_from", "x_to"]
        point_keys = [*grid.tile, "time_s", "x"]
        dense, nearby = materialize(dense), materialize(grid.near(points, dense))
        candidates = salted_join(
            dense.select(*area_keys).distinct(),
            nearby.select(*point_keys).distinct(),
            grid.tile,
        )
        areas_by_point = salted_join(
            dense, materialize(candidates.where(_IS_INSIDE)), area_keys
        )
        pairs = pairs.unionByName(
            salted_join(materialize(areas_by_point), nearby, point_keys)
        )
    return pairs.where(_OWNERS_DIFFER)


def sum_points_in_areas(
    points: DataFrame,
    areas: DataFrame,
    grid: Grid,
    area_keys: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Sum the integer `value_cols` of other owners' points in each area. Areas without points may be omitted."""
    points = grid.place(points)
    sparse, dense = grid.split(grid.cover(areas), MAX_AREAS_COMPARED)
    partials = (
        grid.compare(points, sparse)
        .where(_OWNERS_DIFFER)
        .select(*area_keys, *value_cols)
    )
    if dense is not None:
        # Sum all points, then subtract the area owner's points. Per-owner tiles are dense only for a shared id.
        nearby = grid.near(points, dense)
        partials = partials.union(
            _sweep_prefix_sums(nearby, dense, grid, value_cols).select(
                *area_keys, *value_cols
            )
        )
        owner_grid = replace(grid, keys=[*grid.keys, "owner"])
        owner_sparse, owner_dense = owner_grid.split(
            dense.withColumn("owner", col("area_owner")), MAX_AREAS_COMPARED
        )
        negated = [*area_keys, *(-as_long(name) for name in value_cols)]
        partials = partials.union(
            owner_grid.compare(nearby, owner_sparse).select(*negated)
        )
        if owner_dense is not None:
            partials = partials.union(
                _sweep_prefix_sums(nearby, owner_dense, owner_grid, value_cols).select(
                    *negated
                )
            )
    return partials.groupBy(*area_keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )


def _sweep_prefix_sums(
    points: DataFrame, tiled_areas: DataFrame, grid: Grid, value_cols: Sequence[str]
) -> DataFrame:
    """Return prefix sums along `x` that add up to each area's totals: added at `x_to`, subtracted at `x_from - 1`."""
    keys = [*grid.tile, "strip", "second"]
    point_sums = (
        points.withColumn("strip", bucket("time_s", _STRIP_S))
        .withColumn(
            "second", explode(array(lit(_WHOLE_STRIP), pmod("time_s", lit(_STRIP_S))))
        )
        .groupBy(*keys, "x")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
    )
    first = greatest(col("t_from") - col("strip") * _STRIP_S, lit(0))
    last = least(col("t_to") - col("strip") * _STRIP_S, lit(_STRIP_S - 1))
    seconds = when(last - first == _STRIP_S - 1, array(lit(_WHOLE_STRIP))).otherwise(
        sequence(first, last)
    )
    probes = (
        tiled_areas.withColumn(
            "strip", explode(buckets_between("t_from", "t_to", _STRIP_S))
        )
        .withColumn("second", explode(seconds))
        .withColumn("sign", explode(lit([1, -1])))
        .withColumn(
            "x", when(col("sign") == 1, col("x_to")).otherwise(col("x_from") - 1)
        )
        .where(col("x") >= col("tile_x") * grid.tile_m)
    )
    # Point sums have a null sign and sort first, so a probe includes the points at its own position.
    window = (
        Window.partitionBy(*keys)
        .orderBy("x", "sign")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        point_sums.unionByName(probes, allowMissingColumns=True)
        .withColumns(
            {
                name: col("sign") * coalesce(F.sum(name).over(window), lit(0))
                for name in value_cols
            }
        )
        .where(col("sign").isNotNull())
    )


def find_nearest_area_end(points: DataFrame, areas: DataFrame, grid: Grid) -> DataFrame:
    """Find the matching area with the smallest `x_to` for each distinct point. All areas must have equal width.

    Adds `nearest`, a struct of `x_to` and `area_owner`, breaking ties by the lowest owner. Unmatched points are
    dropped.
    """
    tiled_points = grid.place(points)
    sparse, dense = grid.split(grid.cover(areas), MAX_AREAS_COMPARED)
    matches = grid.compare(tiled_points, sparse)
    columns = [*points.columns, "x_to", "area_owner"]
    if dense is not None:
        dense_matches = _sweep_nearest_ends(grid.near(tiled_points, dense), dense, grid)
        matches = matches.select(*columns).unionByName(dense_matches.select(*columns))
    return (
        matches.where(_OWNERS_DIFFER)
        .groupBy(*points.columns)
        .agg(F.min(struct("x_to", "area_owner")).alias("nearest"))
    )


def _sweep_nearest_ends(
    points: DataFrame, tiled_areas: DataFrame, grid: Grid
) -> DataFrame:
    """Join each point to at most two containing areas: the nearest, and the next nearest with a different owner."""
    keys = [*grid.tile, "time_s"]
    area_ends = tiled_areas.select(
        *grid.tile,
        explode(sequence("t_from", "t_to")).alias("time_s"),
        "x_from",
        "x_to",
        "area_owner"
    ).distinct()
    area_ends = get_top_k_per_key(area_ends, [*keys, "x_to"], ["area_owner"], 2).select(
        *keys,
        col("x_to").alias("x"),
        struct("area_owner", "x_from", "x_to").alias("area")
    )
    point_coords = points.select(*keys, "x").distinct()
    desc_window = Window.partitionBy(*keys).orderBy(desc("x"), desc_nulls_last("area"))

    def get_previous_non_null(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(
            desc_window.rowsBetween(Window.unboundedPreceding, -1)
        )

    owner_changed = col("area.area_owner") != col("best.area_owner")
    candidates = (
        area_ends.unionByName(point_coords, allowMissingColumns=True)
        .withColumn("best", get_previous_non_null(col("area")))
        .withColumn(
            "runner_up", get_previous_non_null(when(owner_changed, col("best")))
        )
        .where(col("area").isNull())
        .select(*keys, "x", inline(array("best", "runner_up")))
        .where(col("x") >= col("x_from"))
    )
    return points.join(materialize(candidates).hint("merge"), [*keys, "x"])
