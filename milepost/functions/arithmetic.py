"""Overflow-safe integer arithmetic for any 32-bit input, including negative and boundary values."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, greatest, least, lit, sequence

from milepost.functions import as_column


def as_long(value: Column | str) -> Column:
    """Cast to a 64-bit integer so that sums and differences cannot overflow."""
    return as_column(value).cast("long")


def span(start: Column | str, end: Column | str) -> Column:
    """Return `end - start` using 64-bit arithmetic."""
    return as_long(end) - as_column(start)


def bucket(value: Column | str, width: int) -> Column:
    """Return the bucket index `floor(value / width)`. Negative values also round down."""
    return floor(as_column(value) / width)


def buckets_between(low: Column | str, high: Column | str, width: int) -> Column:
    """Return an array of the bucket indices that overlap the inclusive range [`low`, `high`]."""
    return sequence(bucket(low, width), bucket(high, width))


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp a non-null value to the range [`low`, `high`]."""
    return least(greatest(as_column(value), lit(low)), lit(high))


def interpolate(
    x: Column, x0: Column | str, x1: Column | str, y0: Column | str, y1: Column | str
) -> Column:
    """Linearly interpolate the value at `x` from the points `(x0, y0)` and `(x1, y1)`."""
    return as_column(y0) + span(y0, y1) * span(x0, x) / span(x0, x1)
