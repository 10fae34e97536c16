"""Event-time timestamp expressions for Spark windows and watermarks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import timestamp_seconds, unix_seconds

from milepost.functions.arithmetic import as_long
from milepost.rules import DAY_S, SlidingWindow

CLOCK = "clock"

# A stream's watermark starts at the Unix epoch, so events at or before second 0 would be late on arrival.
# Offsetting timestamps by a million days makes every 32-bit time and every calendar date positive.
_CLOCK_SHIFT_S = 1_000_000 * DAY_S


def clock(seconds: Column | str) -> Column:
    """Convert an event time in seconds to the offset timestamp used in the `CLOCK` column."""
    return timestamp_seconds(as_long(seconds) + _CLOCK_SHIFT_S)


def time_window(window: SlidingWindow, on: str = CLOCK) -> Column:
    """Return the `window` grouping column, aligned to second 0 of event time."""
    return F.window(
        on,
        f"{window.length_s} seconds",
        f"{window.slide_s} seconds",
        f"{_CLOCK_SHIFT_S % window.slide_s} seconds",
    )


def window_start() -> Column:
    """Return the start of the `window` grouping column in event-time seconds, with the offset removed."""
    return (unix_seconds("window.start") - _CLOCK_SHIFT_S).alias("window_start")
