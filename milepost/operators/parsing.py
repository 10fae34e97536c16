"""Parse raw lines into typed reports. The input is a batch or streaming DataFrame with a `line` column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    exists,
    expr,
    inline,
    isnull,
    size,
    struct,
    when,
)

from milepost.functions import cells
from milepost.functions.road import is_complete
from milepost.schemas import EXPORT_HEADER, REPORT_FIELDS


def _expand_with_pushdown_barrier(struct_col: Column) -> Column:
    """Expand a struct into columns that are evaluated once per row.

    A generator blocks predicate pushdown. With a plain projection, each pushed-down filter would reparse the line.
    """
    return inline(array(struct_col))


def _with_parsed_fields(lines: DataFrame, line_cells: Column) -> DataFrame:
    """Add `cells` and the eight report fields, each null unless its cell is a 32-bit integer."""
    fields_sql = ", ".join(
        f"try_cast(cells[{index}] AS int) AS {name}"
        for index, name in enumerate(REPORT_FIELDS)
    )
    return lines.withColumn("cells", line_cells).select(
        "*", _expand_with_pushdown_barrier(expr(f"struct({fields_sql})"))
    )


def validate_report_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines in one pass: add the eight fields and `is_report`, and keep `line` only if invalid.

    A line is a valid report if its first eight cells are 32-bit integers. Extra cells are ignored.
    """
    parsed = _with_parsed_fields(lines, cells.report_cells(col("line"))).drop("cells")
    return parsed.withColumns(
        {"is_report": is_complete(), "line": when(~is_complete(), col("line"))}
    )


def parse_reports(lines: DataFrame, *extra_cols: str) -> DataFrame:
    """Return `extra_cols` and the eight report fields for every valid line."""
    return (
        validate_report_lines(lines)
        .where("is_report")
        .select(*extra_cols, *REPORT_FIELDS)
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the invalid lines, with the `reason` and `cell_no` of their first parse error."""
    return lines.select(
        "*", _expand_with_pushdown_barrier(cells.report_parse_error(col("line")))
    ).where("reason IS NOT NULL")


def validate_long_records(lines: DataFrame, min_cells: int = 1) -> DataFrame:
    """Add `cells`, a variable-length array of the line's values as 64-bit integers, and `reason`, null if valid."""
    line = col("line")
    reason = (
        when(
            col("cells").isNull(),
            when(line.rlike("[^,]"), "not_integer").otherwise("empty"),
        )
        .when(exists("cells", isnull), "out_of_range")
        .when(size("cells") < min_cells, "too_few_cells")
    )
    return lines.select(
        "*",
        _expand_with_pushdown_barrier(
            struct(cells.parse_long_values(line).alias("cells"))
        ),
    ).withColumn("reason", reason)


def extract_report_fields(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols` and the first eight values of `cells` as named report fields."""
    return records.selectExpr(
        *extra_cols,
        *(f"cells[{index}] AS {name}" for index, name in enumerate(REPORT_FIELDS)),
    )


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate CSV export lines in one pass, dropping header rows.

    Adds the eight fields and `is_record`, and keeps `line` only for malformed rows. A valid record has exactly eight
    cells, optionally quoted, each either a 32-bit integer or empty (parsed as null).
    """
    field_checks = (
        f"({name} IS NOT NULL OR cells[{index}] <=> '')"
        for index, name in enumerate(REPORT_FIELDS)
    )
    return (
        _with_parsed_fields(
            lines.where(~col("line").eqNullSafe(",".join(EXPORT_HEADER))),
            cells.export_cells(col("line")),
        )
        .withColumn("is_record", expr(" AND ".join(field_checks)))
        .withColumn("line", when(~col("is_record"), col("line")))
        .drop("cells")
    )
