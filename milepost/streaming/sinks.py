"""Streaming sinks. Both are exactly-once, and resume from their checkpoint when restarted on the same directory."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from milepost.session import (
    SHUFFLE_PARTITIONS,
    default_settings,
    is_local,
    get_shuffle_partitions,
)
from milepost.sources.ledger import Ledger, Update
from milepost.sources.storage import Storage

# A query copies the session config at startup. Values set explicitly on the session override these defaults.
_STATE_SETTINGS = {
    # Use RocksDB so that state that grows with the fleet or the vocabulary does not have to fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Merge session windows before the shuffle, so a hot key such as a shared vehicle id is reduced to a few rows.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# On local disk, Hadoop already writes checksums, and its default rename spawns several processes per file.
_LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def append_to_files(
    df: DataFrame,
    output_dir: str,
    file_format: str = "parquet",
    *,
    available_now: bool = False,
) -> StreamingQuery:
    """Append a stream's rows to a directory. With `available_now`, stop once all available input is processed."""
    writer = df.writeStream.format(file_format).option("path", output_dir)
    return _start(df.sparkSession, writer, output_dir, available_now)


def apply_batches(
    df: DataFrame,
    ledger: Ledger,
    update: Update,
    output_mode: str = "append",
    *,
    available_now: bool = False,
    after_step: Callable[[], None] | None = None,
) -> StreamingQuery:
    """Run `update` on each micro-batch as one ledger step, and call `after_step` once the step is committed."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch ids are scoped to a checkpoint, and the query id is stable for the lifetime of that checkpoint.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if not ledger.apply(batch_id, batch, update, source=f"stream {query_id}"):
            # The ledger already has this batch, but upstream stateful operators only commit state if it is evaluated.
            batch.write.format("noop").mode("append").save()
        if after_step:
            after_step()

    writer = df.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return _start(df.sparkSession, writer, ledger.path, available_now)


def get_stream_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions for a new streaming query."""
    # Every shuffle partition commits a state store in every batch, and adaptive execution cannot coalesce them.
    if is_local(spark) and spark.conf.get(SHUFFLE_PARTITIONS, None) is None:
        return spark.sparkContext.defaultParallelism
    return get_shuffle_partitions(spark)


def _start(
    spark: SparkSession, writer: DataStreamWriter, output_dir: str, available_now: bool
) -> StreamingQuery:
    settings = _STATE_SETTINGS | {
        SHUFFLE_PARTITIONS: str(get_stream_shuffle_partitions(spark))
    }
    if Storage(spark, output_dir).is_local_disk:
        settings |= _LOCAL_DISK_SETTINGS
    if available_now:
        writer = writer.trigger(availableNow=True)
    with default_settings(spark, settings):
        return writer.option("checkpointLocation", f"{output_dir}/_checkpoint").start()
