"""Replay a stored table through a streaming job, for backfills and for testing new rules on historical traffic."""

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from math import ceil

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, least, lit, percentile_approx, when
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.arithmetic import as_long
from milepost.session import SHUFFLE_PARTITIONS, default_settings, held_setting
from milepost.sources.files import write_by_folder
from milepost.sources.ledger import Ledger, Update
from milepost.sources.storage import Storage
from milepost.sources.workspace import work_folder
from milepost.streaming.feed import Feed
from milepost.streaming.sinks import (
    append_to_files,
    apply_batches,
    get_stream_shuffle_partitions,
)

PART = "part"
REPLAY_PARTS = 3

# A task sorts or aggregates its entire input before the shuffle, and Spark's default 128 MB is about 8 million reports.
# A file stream reads this setting from the session on every micro-batch, so setting it only at startup is not enough.
_SCAN_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# A post-shuffle task holds all of its groups in memory, so limit it to about this many bytes of a stored part.
_STATE_TASK_BYTES = 8 * 2**20

# Each additional shuffle partition adds a state store, which has a 64 MB off-heap write buffer by default.
_MANY_STORES_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "16"
}

# Ledger steps have no per-task state store, so smaller tasks add little overhead. By default, adaptive execution
# would coalesce their partitions back up to 64 MB, which can hold millions of groups.
_STEP_TASK_BYTES = 4 * 2**20
_STEP_SETTINGS = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m"}


def assign_replay_parts(
    rows: DataFrame, arrival_order: Column, n_parts: int = REPLAY_PARTS
) -> DataFrame:
    """Add a `PART` column that splits the rows into similarly sized parts by `arrival_order`."""
    (boundaries,) = _compute_part_boundaries(rows, n_parts, arrival_order)
    return rows.withColumn(PART, _count_boundaries_below(arrival_order, boundaries))


def assign_parts_within_watermark(
    rows: DataFrame,
    arrival_order: Column,
    seconds: Column,
    lateness_s: int,
    n_parts: int = REPLAY_PARTS,
) -> DataFrame:
    """Assign parts for a watermarked job, so that no row is more than `lateness_s` behind a row in an earlier part.

    Like `assign_replay_parts`, this keeps out-of-order arrivals. Rows are only reassigned to avoid late-data drops.
    """
    arrival_boundaries, time_boundaries = _compute_part_boundaries(
        rows, n_parts, arrival_order, seconds
    )
    min_part = _count_boundaries_below(seconds, time_boundaries)
    max_part = _count_boundaries_below(as_long(seconds) + lateness_s, time_boundaries)
    return rows.withColumn(
        PART,
        least(
            greatest(
                _count_boundaries_below(arrival_order, arrival_boundaries), min_part
            ),
            max_part,
        ),
    )


def _compute_part_boundaries(
    rows: DataFrame, n_parts: int, *order_cols: Column
) -> list[list[int]]:
    probabilities = [index / n_parts for index in range(1, n_parts + 1)]
    (quantiles,) = rows.agg(
        *(percentile_approx(order_col, probabilities, 100) for order_col in order_cols)
    ).collect()
    return [(values or [])[:-1] for values in quantiles]


def _count_boundaries_below(value: Column, boundaries: list[int]) -> Column:
    return sum(
        (when(value > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )


class Replay:
    """Stage rows for replay into a new feed, ordered by their integer `PART` column.

    Start a query on `feed`, then pass it to `play`. If `ends_at` (a row's event time in seconds) is given, the feed
    ends after the last part. Each part is one micro-batch. Methods that start the query themselves also raise its
    shuffle partition count above the session's if the largest part requires it.
    """

    def __init__(
        self,
        rows: DataFrame,
        *,
        ends_at: Column | None = None,
        file_format: str = "parquet",
    ) -> None:
        spark = rows.sparkSession
        work_dir = work_folder(spark, "replay")
        observation = Observation()
        observed_df = (
            rows
            if ends_at is None
            else rows.observe(observation, F.max(ends_at).alias("last_time_s"))
        )
        write_by_folder(observed_df, f"{work_dir}/waiting", PART, file_format)
        storage = Storage(spark, work_dir)
        part_ids = (
            int(name.removeprefix(f"{PART}="))
            for name in storage.names(f"{work_dir}/waiting")
        )
        self._parts = [
            f"{work_dir}/waiting/{PART}={part_id}" for part_id in sorted(part_ids)
        ]
        self._largest_part_bytes = max(map(storage.size, self._parts), default=0)
        self._last_time_s = (
            observation.get["last_time_s"]
            if ends_at is not None and self._parts
            else None
        )
        self.feed = Feed(
            spark, f"{work_dir}/feed", rows.drop(PART).schema.toDDL()
        ).create()
        self.output_dir = f"{work_dir}/output"

    def play(self, query: StreamingQuery) -> None:
        """Publish the parts one at a time, waiting for the query to process each, then stop the query."""
        try:
            with default_settings(self.feed.spark, _SCAN_SETTINGS, exclusive=False):
                for part in self._parts:
                    self.feed.adopt(
                        part, self._last_time_s if part == self._parts[-1] else None
                    )
                    query.processAllAvailable()
        finally:
            query.stop()

    def into_files(
        self, transform: Callable[[DataFrame], DataFrame], file_format: str = "parquet"
    ) -> DataFrame:
        """Replay the rows through a streaming transformation, and return all appended output."""
        transformed_df = transform(self.feed.stream(batch_bytes=None))
        with self._bounded_tasks(_STATE_TASK_BYTES):
            self.play(append_to_files(transformed_df, self.output_dir, file_format))
        return self.feed.spark.read.load(
            self.output_dir, format=file_format, schema=transformed_df.schema
        )

    def through(self, start: Callable[[DataFrame, Ledger], StreamingQuery]) -> Ledger:
        """Replay the rows through a job that writes to a ledger, and return the ledger."""
        ledger = Ledger(self.feed.spark, self.output_dir)
        with self._bounded_tasks(_STATE_TASK_BYTES):
            self.play(start(self.feed.stream(batch_bytes=None), ledger))
        return ledger

    def into_ledger(self, update: Update) -> Ledger:
        """Replay the rows through `update`, one ledger step per micro-batch, and return the ledger."""
        with self._bounded_tasks(_STEP_TASK_BYTES), default_settings(
            self.feed.spark, _STEP_SETTINGS, exclusive=False
        ):
            return self.through(
                lambda stream, ledger: apply_batches(stream, ledger, update)
            )

    @contextmanager
    def _bounded_tasks(self, task_bytes: int) -> Iterator[None]:
        """Temporarily ensure at least one shuffle partition per `task_bytes` of the largest part."""
        spark = self.feed.spark
        min_partitions = ceil(self._largest_part_bytes / task_bytes)
        # Steps read their intermediate results through the session that the query clones at startup.
        with default_settings(
            spark, _SCAN_SETTINGS, exclusive=False
        ), ExitStack() as stack:
            if min_partitions > get_stream_shuffle_partitions(spark):
                stack.enter_context(
                    held_setting(spark, SHUFFLE_PARTITIONS, str(min_partitions))
                )
                stack.enter_context(
                    default_settings(spark, _MANY_STORES_SETTINGS, exclusive=False)
                )
            yield
