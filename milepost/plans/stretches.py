"""Search a key's rows within a time range, using a single shuffle regardless of the range's length.

Spark splits each key's time series into overlapping blocks: time blocks padded with context rows on either side. It
partitions by block and sorts by time and position, and each task then runs binary searches over a few complete blocks
at a time.
"""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode

from milepost.functions.arithmetic import buckets_between, as_long
from milepost.plans.timeline import BLOCK, BLOCK_TICKS, time_block

ROWS_AT_ONCE = 100_000

# Much larger than the difference between any two 32-bit times or positions.
_GROUP_TIME_OFFSET = 2**34

# Serialize the search code with each task so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TimeBlockIndex:
    """Binary search index over `rows` sorted by group (key and block), time and position.

    `x` holds each row's position, and `second_no` the index of its time in the ascending `seconds` array. Each
    group's times get a large offset in `seconds`, so a search by time never crosses into another group.
    """

    def __init__(
        self, rows: pa.Table, group_keys: Sequence[str], position: str
    ) -> None:
        self.rows = rows
        self.x = rows[position].to_numpy().astype(np.int64)
        offset_times = (
            _assign_group_ids(rows, group_keys) * _GROUP_TIME_OFFSET
            + rows["time_s"].to_numpy()
        )
        self.seconds, self.second_no = np.unique(offset_times, return_inverse=True)
        self.order = self.place(self.second_no, self.x)

    @staticmethod
    def place(second_no: np.ndarray, x: np.ndarray) -> np.ndarray:
        """Encode a time index and an integer position as a search key for `order`."""
        return second_no * _GROUP_TIME_OFFSET + x.astype(np.int64)


def partition_with_overlap(
    rows: DataFrame, keys: Sequence[str], *, back: int, ahead: int
) -> DataFrame:
    """Partition by the keys and a new `BLOCK`, padding each block with rows `back` seconds before and `ahead` after it.

    Rows should already be deduplicated by time and position, so that the size of the road bounds the block size.
    """
    target_blocks = buckets_between(
        as_long("time_s") - ahead, as_long("time_s") + back, BLOCK_TICKS
    )
    return rows.withColumn(BLOCK, explode(target_blocks)).repartition(*keys, BLOCK)


def with_block_search(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    search: Callable[[TimeBlockIndex], pa.Array],
    column_ddl: str,
) -> DataFrame:
    """Add the result of `search` as a column to the output of `partition_with_overlap`, and drop the overlap rows.

    `column_ddl` gives the new column's name and type. The keys, `time_s` and `position` must not be null.
    """
    group_keys = [*keys, BLOCK]
    output_col = column_ddl.split()[0]
    min_rows = ROWS_AT_ONCE

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches, group_keys, min_rows):
            yield from table.append_column(
                output_col, search(TimeBlockIndex(table, group_keys, position))
            ).to_batches()

    return (
        rows.sortWithinPartitions(*group_keys, "time_s", position)
        .mapInArrow(search_partition, f"{rows.schema.toDDL()}, {column_ddl}")
        .where(col(BLOCK) == time_block())
        .drop(BLOCK)
    )


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str], min_rows: int
) -> Iterator[pa.Table]:
    """Combine sorted batches into tables of complete groups.

    Once `min_rows` are buffered, the buffer is flushed at the first batch that contains a group boundary.
    """
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows and (
            split_index := int(_assign_group_ids(batch, keys).argmax())
        ):
            yield pa.Table.from_batches([*buffer[:-1], batch.slice(0, split_index)])
            buffer = [batch.slice(split_index)]
    if buffer:
        yield pa.Table.from_batches(buffer)


def _assign_group_ids(
    rows: pa.Table | pa.RecordBatch, keys: Sequence[str]
) -> np.ndarray:
    is_group_start = np.zeros(len(rows), bool)
    for values in (np.asarray(rows[key]) for key in keys):
        is_group_start[1:] |= values[1:] != values[:-1]
    return np.cumsum(is_group_start, dtype=np.int64)
