"""Readers for the input tables, each stored as a Parquet file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from milepost.functions.road import is_complete
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.storage import Storage

# Parquet row groups are rarely smaller than this, and a scan cannot split one.
_SMALL_ROW_GROUP_BYTES = 16 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_text_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table that is expensive to parse, repartitioning it if it has too few row groups to use all cores."""
    df = read_table(spark, data_dir, table_name)
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        Storage(spark, data_dir).size(f"{data_dir}/{table_name}.parquet")
        < n_cores * _SMALL_ROW_GROUP_BYTES
    )
    return df.repartition(n_cores) if is_small else df


def read_complete_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the position reports that have no null fields, as most operators require."""
    return read_table(spark, data_dir, "position_reports").where(is_complete())


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)
