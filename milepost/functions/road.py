"""Row-level predicates and derived columns for position reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from milepost.functions import as_column
from milepost.functions.arithmetic import as_long
from milepost.rules import EASTBOUND, HOUR_S, METRES_PER_MILE, SPEED_LIMIT_MPH, Zone
from milepost.schemas import REPORT_FIELDS


def is_complete() -> Column:
    """Check whether all eight report fields are non-null."""
    return expr(" AND ".join(f"{field} IS NOT NULL" for field in REPORT_FIELDS))


def is_speeding(limit_mph: int = SPEED_LIMIT_MPH, speed_col: str = "spd") -> Column:
    """Check whether the speed is strictly above the limit."""
    return col(speed_col) > limit_mph


def is_stationary() -> Column:
    return col("spd") == 0


def is_moving() -> Column:
    """Check whether the speed is positive. Negative speeds are error codes, neither moving nor stationary."""
    return col("spd") > 0


def is_in_zone(zone: Zone) -> Column:
    return col("seg").between(zone.first_seg, zone.last_seg)


def heading() -> Column:
    """Return 1 if positions increase in the direction of travel, or -1 if they decrease."""
    return when(col("dir") == EASTBOUND, 1).otherwise(-1)


def progress_m() -> Column:
    """Return the position, signed so that it always increases in the direction of travel."""
    return as_long("pos") * heading()


def metres_per_second(mph: Column | str) -> Column:
    return as_column(mph) * (METRES_PER_MILE / HOUR_S)
