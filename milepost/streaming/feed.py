"""File-based streaming sources (feeds) and their event-time watermarks.

Spark has no concept of end of stream, so the final windows of a replayed dataset would never close. A producer
therefore ends its feed with a control record that carries the last event time in the `END_OF_FEED` column.
"""

import time
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from milepost.functions.event_time import CLOCK, clock
from milepost.sources.files import BATCH_BYTES, file_stream_reader
from milepost.sources.storage import Storage

END_OF_FEED = "end_of_feed_s"


class Feed:
    """A Parquet source directory to which a producer atomically adds parts, one subdirectory each."""

    def __init__(self, spark: SparkSession, path: str, schema: str) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self._storage = Storage(spark, path)
        self._last_arrival_ms = 0

    def create(self) -> "Feed":
        """Create the source directory so that a stream can start before the first part arrives."""
        self._storage.make_folder(self.path)
        return self

    def stream(self, batch_bytes: int | None = BATCH_BYTES) -> DataFrame:
        """Read the feed as a streaming DataFrame. In the control record, all columns except `END_OF_FEED` are null.

        A backlog is read in micro-batches of about `batch_bytes`, ordered by part arrival and then by file name.
        """
        return (
            file_stream_reader(self.spark, batch_bytes)
            .schema(f"{self.schema}, {END_OF_FEED} bigint")
            .parquet(self.path)
        )

    def publish(self, df: DataFrame) -> None:
        """Atomically publish a DataFrame to the feed as one part."""
        with self._storage.draft_folder(f"{self.path}/part") as staging_dir:
            df.write.parquet(staging_dir)
            self.adopt(staging_dir)

    def adopt(self, staging_dir: str, last_time_s: int | None = None) -> str:
        """Move a staged directory into the feed as one part and return its path. `last_time_s` also ends the feed."""
        self._stamp(staging_dir)
        if last_time_s is not None:
            control_df = self.spark.range(1, numPartitions=1).select(
                lit(last_time_s).cast("long").alias(END_OF_FEED)
            )
            control_df.write.parquet(f"{staging_dir}/end")
            self._stamp(f"{staging_dir}/end")
        self._storage.rename(staging_dir, part_dir := f"{self.path}/part-{uuid4().hex}")
        return part_dir

    def end(self, last_time_s: int) -> None:
        """Publish the end-of-feed control record, with `last_time_s` as the maximum event time."""
        with self._storage.draft_folder(f"{self.path}/part") as staging_dir:
            self.adopt(staging_dir, last_time_s)

    def _stamp(self, directory: str) -> None:
        """Set strictly increasing file modification times, which determine the order in which streams read files."""
        for file_name in self._storage.names(directory):
            self._last_arrival_ms = max(
                self._last_arrival_ms + 1, time.time_ns() // 10**6
            )
            self._storage.set_modified(
                f"{directory}/{file_name}", self._last_arrival_ms
            )


def is_end_of_feed(df: DataFrame) -> Column:
    """Return a predicate that matches the end-of-feed control record. Always false for other sources."""
    return col(END_OF_FEED).isNotNull() if END_OF_FEED in df.columns else lit(False)


def with_watermark(
    df: DataFrame,
    event_time_s: Column,
    condition: Column,
    *,
    lateness_s: int,
    run_out_s: int,
) -> DataFrame:
    """Add a watermarked `CLOCK` column derived from `event_time_s` and return the rows that match `condition`.

    A row is on time if it is at most `lateness_s` behind the maximum event time seen so far. Rows with a null event
    time are dropped. All others advance the watermark even if they fail `condition`, so stationary vehicle alerts do
    not stall when traffic resumes. At the end of the feed, event time advances by a further `run_out_s`.
    """
    if END_OF_FEED in df.columns:
        event_time_s = coalesce(
            col(END_OF_FEED) + (lateness_s + run_out_s), event_time_s
        )
    timestamped_df = df.withColumn(CLOCK, clock(event_time_s)).where(
        col(CLOCK).isNotNull()
    )
    # Add one second because Spark treats a row exactly at the watermark as late. The always-false null check
    # references the event-time column, which prevents predicate pushdown below the watermark.
    return (
        timestamped_df.withWatermark(CLOCK, f"{lateness_s + 1} seconds")
        .where((condition & ~is_end_of_feed(df)) | col(CLOCK).isNull())
        .drop(END_OF_FEED)
    )
