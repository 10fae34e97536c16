"""Assign ids to incoming raw text lines, so that jobs that depend on arrival order can read text files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    row_number,
    shiftleft,
    shiftright,
)

from milepost.operators.parsing import get_rejected_lines, validate_report_lines
from milepost.plans.joins import broadcast_if_small
from milepost.schemas import REPORT_FIELDS
from milepost.sources.files import SPLIT
from milepost.sources.ledger import Step, Table
from milepost.sources.workspace import materialize

QUARANTINE = Table(
    "quarantine", "file_name string, line string, reason string, cell_no int"
)

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def add_line_ids(step: Step, lines: DataFrame, *, by: Sequence[str] = ()) -> DataFrame:
    """Add a `line_id` that increases monotonically, with gaps, across batches, across files and within each file.

    The id combines the number of the line's `SPLIT` with its row index, so the lines are not shuffled. A batch from a
    non-file source is treated as one split. The lines are materialized, partitioned by the flag columns in `by`.
    """
    if SPLIT not in lines.columns:
        lines = lines.coalesce(1).withColumn(SPLIT, lit(0))
    indexed_lines = materialize(
        lines.withColumn("line_id", monotonically_increasing_id() % 2**_ROW_BITS), by=by
    )
    split_offset = step.notes.get("n_splits", 0)
    # This unpartitioned window only processes one row per split in the batch.
    split_no = row_number().over(Window.orderBy(SPLIT)).cast("long") + split_offset
    splits = indexed_lines.select(SPLIT).distinct().withColumn("split_no", split_no)
    observation = Observation()
    splits = materialize(splits.observe(observation, count("*").alias("n_splits")))
    step.notes["n_splits"] = split_offset + observation.get["n_splits"]
    joined_df = indexed_lines.join(broadcast_if_small(splits), SPLIT)
    return joined_df.withColumn(
        "line_id", shiftleft("split_no", _ROW_BITS) + col("line_id")
    ).drop(SPLIT, "split_no")


def get_split_id(line_id_col: str) -> Column:
    """Extract the split number from a line id. It is non-decreasing in line id order."""
    return shiftright(line_id_col, _ROW_BITS)


def receive_reports(step: Step, lines: DataFrame) -> DataFrame:
    """Parse a batch of raw lines into one `delivery` of typed reports with increasing ids. Quarantine invalid lines."""
    validated_lines = add_line_ids(step, validate_report_lines(lines), by=["is_report"])
    step.write(
        QUARANTINE,
        get_rejected_lines(
            validated_lines.where("NOT is_report").select("file_name", "line")
        ),
    )
    return validated_lines.where("is_report").selectExpr(
        "line_id AS report_id", f"{step.number} AS delivery", *REPORT_FIELDS
    )
