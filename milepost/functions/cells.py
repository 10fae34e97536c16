"""Parse integer fields from comma-separated lines.

A valid integer is strictly an optional sign followed by ASCII digits. Spark's casts and CSV reader are more
permissive (they trim, unquote and skip input), so a regex validates the format and a cast checks only the range.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    get,
    lit,
    regexp_count,
    replace,
    rtrim,
    split,
    struct,
    transform,
    when,
)

from milepost.schemas import REPORT_FIELDS

_N_FIELDS = len(REPORT_FIELDS)
_INTEGER = r"[+-]?[0-9]++"
_SHORT_INTEGER = r"[+-]?[0-9]{1,9}+"
_EXPORT_CELL = rf'(?:"(?:{_INTEGER})?"|{_INTEGER})?'


def _fields(cell_pattern: str) -> str:
    return ",".join([cell_pattern] * _N_FIELDS)


def _split_fields(line: Column) -> Column:
    """Split a line into its first eight cells plus the unsplit remainder."""
    return split(line, ",", _N_FIELDS + 1)


def report_cells(line: Column) -> Column:
    """Return the cells of a line that starts with eight integers of any size, or null for any other line."""
    return when(line.rlike(rf"\A{_fields(_INTEGER)}(?:,|\z)"), _split_fields(line))


def export_cells(line: Column) -> Column:
    """Return the unquoted cells if there are exactly eight, each empty or an integer of any size; otherwise null."""
    return when(
        line.rlike(rf"\A{_fields(_EXPORT_CELL)}\z"),
        _split_fields(replace(line, lit('"'))),
    )


def report_parse_error(line: Column) -> Column:
    """Return the first parse error as a struct of `reason` and `cell_no`, or null if the line is a valid report.

    Nine digits always fit in 32 bits, so a fast-path regex validates nearly every line without splitting it.
    """

    def make_error(reason: str, cell_no: Column | None = None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(cell_no).cast("int").alias("cell_no")
        )

    def validate_cell(cell: Column, index: Column) -> Column:
        format_error = when(
            ~cell.rlike(rf"\A{_INTEGER}\z"), make_error("not_integer", index + 1)
        )
        return format_error.when(
            cell.try_cast("int").isNull(), make_error("out_of_range", index + 1)
        )

    cells = F.slice(_split_fields(line), 1, _N_FIELDS)
    return (
        when(line.rlike(rf"\A{_fields(_SHORT_INTEGER)}(?:,|\z)"), None)
        .when(line.isNull() | (line == ""), make_error("empty"))
        .when(regexp_count(line, lit(",")) < _N_FIELDS - 1, make_error("too_few_cells"))
        .otherwise(get(array_compact(transform(cells, validate_cell)), 0))
    )


def parse_long_values(line: Column) -> Column:
    """Parse a line into an array of longs, ignoring trailing commas. Overflowing cells and malformed lines are null."""
    is_valid = line.rlike(rf"\A{_INTEGER}(?:,{_INTEGER})*+,*+\z")
    return when(is_valid, split(rtrim(line, lit(",")), ",").try_cast("array<bigint>"))
