"""Readers and writers for text and CSV files. Writers never overwrite existing data."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, regexp_replace, replace, right
from pyspark.sql.streaming import DataStreamReader

from milepost.session import default_settings
from milepost.sources.storage import Storage

# Approximate input size per micro-batch, in whole files. Any remaining backlog is deferred to later batches.
BATCH_BYTES = 16 * 2**30

# Column identifying the input split that one task reads. Splits sort by file arrival time, then path and offset.
SPLIT = "split"

# Maximum number of open output files per task, and the size of the Parquet row group that each one buffers.
_MAX_OPEN_FILES = 32
_ROW_GROUP_BYTES = 16 * 2**20

_FILE_LINE_EXPRS = ("_metadata.file_path AS file_name", "value AS line")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, glob or directory (recursively) as `(file_name, line)` rows."""
    return spark.read.text(path, recursiveFileLookup=True).selectExpr(*_FILE_LINE_EXPRS)


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    """Return a recursive file stream reader that reads the oldest files first, about `batch_bytes` per trigger."""
    reader = spark.readStream.option("recursiveFileLookup", True)
    return (
        reader
        if batch_bytes is None
        else reader.option("maxBytesPerTrigger", batch_bytes)
    )


def read_line_stream(
    spark: SparkSession, input_dir: str, batch_bytes: int | None = BATCH_BYTES
) -> DataFrame:
    """Stream text files from a directory (recursively) with the columns `file_name`, `line` and `SPLIT`."""
    split_expr = f"struct(_metadata.file_modification_time, _metadata.file_path, _metadata.file_block_start) AS {SPLIT}"
    return (
        file_stream_reader(spark, batch_bytes)
        .text(input_dir)
        .selectExpr(*_FILE_LINE_EXPRS, split_expr)
    )


def create_lines_df(spark: SparkSession, lines: Iterable[str | None]) -> DataFrame:
    """Create a DataFrame with a single `line` column from a small in-memory collection."""
    return spark.createDataFrame([(line,) for line in lines], "line string")


def read_csv(
    spark: SparkSession, path: str, schema: str | None = None, *, header: bool = False
) -> DataFrame:
    """Read CSV, such as job output, failing on malformed records. Infers the schema if none is given."""
    return spark.read.csv(
        path, schema=schema, header=header, inferSchema=schema is None, mode="FAILFAST"
    )


def write_files(
    df: DataFrame,
    path: str,
    file_format: str,
    *,
    single_file: bool = False,
    **options: object,
) -> None:
    """Write a DataFrame as a directory of part files, or as one file if `single_file` is set.

    A single file is written by one task. Upstream stages still run in parallel, but the result must be small
    enough for one machine to write.
    """
    if single_file:
        write_single_file(df.repartition(1), path, file_format, **options)
    else:
        df.write.save(path, format=file_format, mode="errorifexists", **options)


def write_by_folder(
    df: DataFrame,
    path: str,
    partition_by: str | list[str],
    file_format: str = "parquet",
    mode: str = "errorifexists",
) -> None:
    """Write a DataFrame partitioned by one or more low-cardinality columns, without a shuffle.

    By default each task buffers all of its rows to sort them by partition. Concurrent writers keep one file open per
    partition instead, and only fall back to sorting the remaining rows when they reach the open file limit.
    """
    settings = {"spark.sql.maxConcurrentOutputFileWriters": str(_MAX_OPEN_FILES)}
    with default_settings(df.sparkSession, settings, exclusive=False):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).save(
            path, file_format, mode, partitionBy=partition_by
        )


def write_single_file(
    partition: DataFrame, path: str, file_format: str, **options: object
) -> None:
    """Write a single-partition DataFrame to the file `path`, preserving row order."""
    storage = Storage(partition.sparkSession, path)
    with storage.draft_folder(path) as staging_dir:
        partition.write.save(staging_dir, format=file_format, **options)
        (part_file,) = storage.names(staging_dir)
        storage.rename(f"{staging_dir}/{part_file}", path)


def sanitise_line(line_col: str = "line") -> Column:
    """Sanitise a string column so that each value round-trips through a text file as one line.

    Line breaks would split the value, and a byte order mark would be stripped at the start of a file. Both are
    replaced with spaces, which preserves number and word boundaries. Nulls become empty strings.
    """
    text = coalesce(line_col, lit(""))
    for char in "\n\r\N{BYTE ORDER MARK}":
        text = replace(text, lit(char), lit(" "))
    return text.alias(line_col)


def restore_text_files(lines_df: DataFrame, output_dir: str, order_col: str) -> str:
    """Write archived lines back to text files for file-based jobs, and return `output_dir`.

    Output is partitioned as `file_name=<name>` and sorted by `order_col`, so a quarantined line can be traced to its
    source. Only large sources are split across multiple files. File names are sanitised to be valid on any file system.
    """
    # Java tests the ranges of a character class one by one, so the predefined class is about three times as fast.
    safe_name = right(regexp_replace("file_name", r"[^\w.-]", "_"), lit(200))
    rebalanced_df = lines_df.withColumn("file_name", safe_name).hint(
        "rebalance", "file_name"
    )
    sorted_df = rebalanced_df.sortWithinPartitions("file_name", order_col).select(
        "file_name", sanitise_line()
    )
    write_files(sorted_df, output_dir, "text", partitionBy="file_name")
    return output_dir
