"""Merge CSV exports into a single export, globally sorted by vehicle and time."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    asc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from milepost.operators.parsing import validate_export_lines
from milepost.plans.prefix import with_row_number
from milepost.schemas import EXPORT_HEADER, REPORT_FIELDS, REPORT_SCHEMA
from milepost.session import run_concurrently
from milepost.sources.files import read_csv, read_lines, write_files, write_single_file
from milepost.sources.storage import Storage
from milepost.sources.workspace import materialize, scratch_space

EXPORT_DIR = "export"
SORTED_CSV = "sorted.csv"
QUARANTINE_DIR = "quarantine"
BACKUP_DIR = "_replaced"

# The columns after `vid` and `time_s` are tie-breakers that make the order deterministic.
_SORT_COLUMNS = ("vid", "time_s", "spd", "xway", "lane", "dir", "seg", "pos")
_MARKER_FILE = "_SORTED_EXPORT"


def sort_exports(
    spark: SparkSession, input_path: str, output_dir: str, *, single_file: bool = False
) -> str:
    """Sort the records of all CSV exports at `input_path` into `<output_dir>/export` and return that path.

    The directory contains the quarantined malformed lines and the sorted files. Each file has a header, and file name
    order matches the sort order. A rerun swaps in the new export only once it is complete, so a failed run leaves the
    previous export in place. Replaced exports are kept in `<output_dir>/_replaced` until deleted manually. A directory
    that this job did not write is never modified.
    """
    storage = Storage(spark, output_dir)
    export_dir = f"{output_dir}/{EXPORT_DIR}"
    if storage.exists(export_dir) and not _is_managed_export(storage, export_dir):
        raise FileExistsError(
            f"refusing to replace {export_dir}, which holds more than a sorted export"
        )

    lines = read_lines(spark, input_path)
    with scratch_space(spark), storage.draft_folder(export_dir) as staging_dir:
        validated = materialize(validate_export_lines(lines))
        malformed = validated.where("NOT is_record").select(*lines.columns)
        run_concurrently(
            spark,
            lambda: _write_sorted(
                validated.where("is_record").select(*REPORT_FIELDS),
                f"{staging_dir}/{SORTED_CSV}",
                single_file,
            ),
            lambda: write_files(
                malformed, f"{staging_dir}/{QUARANTINE_DIR}", "parquet"
            ),
        )
        storage.publish_text(f"{staging_dir}/{_MARKER_FILE}", "")
        _replace_export(storage, staging_dir, export_dir, f"{output_dir}/{BACKUP_DIR}")
    return export_dir


def read_sorted_export(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the sorted export and add `row_no`, the global row number across its files."""
    records = read_csv(
        spark, f"{output_dir}/{EXPORT_DIR}/{SORTED_CSV}", REPORT_SCHEMA, header=True
    )
    indexed = records.withColumns(
        {
            "split": struct("_metadata.file_name", "_metadata.file_block_start"),
            "place_in_split": monotonically_increasing_id(),
        }
    )
    return with_row_number(
        indexed, [], ["place_in_split"], "row_no", part="split"
    ).select("row_no", *REPORT_FIELDS)


def sortable_name(part_name: str) -> str:
    """Return a zero-padded name for Spark's `part-<task>-<job>-c<file>.csv` that sorts correctly at any file count."""
    fields = part_name.removesuffix(".csv").split("-")
    return f"part-{int(fields[1]):010d}-{int(fields[-1].removeprefix('c')):07d}.csv"


def _write_sorted(records: DataFrame, path: str, single_file: bool) -> None:
    sort_keys = [asc_nulls_last(field) for field in _SORT_COLUMNS]
    if single_file:
        sorted_df = records.repartition(1).sortWithinPartitions(*sort_keys)
        write_single_file(sorted_df.toDF(*EXPORT_HEADER), path, "csv", header=True)
        return
    # Salt the sort key with the input partition id so that a heavily duplicated record can span several files.
    sorted_df = (
        records.withColumn("read_by", spark_partition_id())
        .orderBy(*sort_keys, "read_by")
        .drop("read_by")
    )
    write_files(sorted_df.toDF(*EXPORT_HEADER), path, "csv", header=True)
    storage = Storage(records.sparkSession, path)
    for name in storage.names(path):
        storage.rename(f"{path}/{name}", f"{path}/{sortable_name(name)}")


def _is_managed_export(storage: Storage, path: str) -> bool:
    return storage.exists(f"{path}/{_MARKER_FILE}") and set(storage.names(path)) <= {
        SORTED_CSV,
        QUARANTINE_DIR,
    }


def _replace_export(
    storage: Storage, staging_dir: str, export_dir: str, backup_dir: str
) -> None:
    backup_path = f"{backup_dir}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}"
    if storage.exists(export_dir):
        storage.rename(export_dir, backup_path)
    try:
        storage.rename(staging_dir, export_dir)
    finally:
        if storage.exists(backup_path) and not storage.exists(export_dir):
            storage.rename(backup_path, export_dir)
