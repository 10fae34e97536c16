"""Ingest raw lines and reports into stored tables, quarantining invalid records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size, timestamp_millis, when

from milepost.functions.arithmetic import bucket, as_long
from milepost.functions.cells import report_parse_error
from milepost.operators.parsing import (
    extract_report_fields,
    parse_reports,
    get_rejected_lines,
    validate_long_records,
)
from milepost.plans.groups import get_latest_per_key
from milepost.plans.joins import broadcast_if_small, prefilter
from milepost.rules import HOUR_S
from milepost.schemas import REPORT_FIELDS, REPORT_SCHEMA, TABLE_SCHEMAS
from milepost.session import run_concurrently
from milepost.sources.files import write_by_folder, write_files
from milepost.sources.ledger import Ledger, Table
from milepost.sources.storage import Storage

LOADED_REPORTS = Table("reports", f"file_name string, line_id bigint, {REPORT_SCHEMA}")
FILE_LOAD_STATUS = Table(
    "files",
    "load_no bigint, file_name string, n_lines bigint, n_bad bigint, first_bad_line_id bigint",
    merge=lambda statuses: get_latest_per_key(statuses, ["file_name"], "load_no"),
)

ARCHIVE_SCHEMA = f"{TABLE_SCHEMAS['position_reports']}, event_ms bigint, event_time timestamp, event_hour int"


def quarantine_bad_lines(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed lines and their rejection reasons to a new table, and return that table."""
    rejected = get_rejected_lines(lines)
    write_files(rejected, quarantine_path, "parquet")
    return lines.sparkSession.read.schema(rejected.schema).parquet(quarantine_path)


def ingest_long_records(
    lines: DataFrame, quarantine_path: str, min_cells: int = 1
) -> DataFrame:
    """Return `line_id`, `n_cells` and `cells` for lines containing only 64-bit integers, and quarantine the rest."""
    validated = validate_long_records(lines, min_cells)
    write_files(
        validated.where("reason IS NOT NULL").drop("cells"), quarantine_path, "parquet"
    )
    return validated.where("reason IS NULL").select(
        "line_id", size("cells").alias("n_cells"), "cells"
    )


def ingest_long_reports(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Parse reports with 64-bit fields, for values that overflow the default schema. Also quarantine short lines."""
    return extract_report_fields(
        ingest_long_records(lines, quarantine_path, len(REPORT_FIELDS)), "line_id"
    )


def load_clean_files(lines: DataFrame, ledger: Ledger) -> None:
    """Load reports from files with no malformed lines, and record the load status of each file.

    Files that are already loaded are skipped. Rejected files are revalidated, since they may have been fixed.
    """
    bad_line_id = when(report_parse_error(col("line")).isNotNull(), col("line_id"))
    loaded_files = ledger.entries(FILE_LOAD_STATUS).where("n_bad = 0")
    with ledger.step() as step:
        statuses = step.write(
            FILE_LOAD_STATUS,
            lines.select("file_name", bad_line_id.alias("bad_line_id"))
            .groupBy("file_name")
            .agg(
                lit(step.number).alias("load_no"),
                count("*").alias("n_lines"),
                count("bad_line_id").alias("n_bad"),
                F.min("bad_line_id").alias("first_bad_line_id"),
            )
            .join(loaded_files, "file_name", "left_anti"),
        )
        valid_files = broadcast_if_small(
            statuses.where("n_bad = 0").select("file_name")
        )
        step.write(
            LOADED_REPORTS,
            parse_reports(lines, "file_name", "line_id").join(
                valid_files, "file_name", "left_semi"
            ),
        )


def load_summary(ledger: Ledger) -> DataFrame:
    """Return the latest load status and the number of loaded reports for each file."""
    row_counts = (
        ledger.read(LOADED_REPORTS)
        .groupBy("file_name")
        .agg(count("*").alias("n_loaded"))
    )
    return (
        ledger.read(FILE_LOAD_STATUS)
        .drop("load_no")
        .join(row_counts, "file_name", "left")
        .fillna({"n_loaded": 0})
    )


def archive_by_event_hour(reports: DataFrame, archive_dir: str) -> None:
    """Append reports to `<archive_dir>/reports`, partitioned by event hour.

    Reports with a null time go to `<archive_dir>/quarantine`. Existing reports are skipped, so reruns are idempotent
    and complete a failed run. Rows are not repartitioned by hour, since that would cause skew by sending a full hour
    of the feed to a single task.
    """
    event_ms = as_long("time_s") * 1000
    timestamped = reports.where("time_s IS NOT NULL").withColumns(
        {
            "event_ms": event_ms,
            "event_time": timestamp_millis(event_ms),
            "event_hour": bucket("time_s", HOUR_S).cast("int"),
        }
    )
    run_concurrently(
        reports.sparkSession,
        lambda: _append_new(timestamped, f"{archive_dir}/reports", "event_hour"),
        lambda: _append_new(
            reports.where("time_s IS NULL"), f"{archive_dir}/quarantine", "delivery"
        ),
    )


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the reports written by `archive_by_event_hour`."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{archive_dir}/reports")


def _append_new(reports: DataFrame, path: str, partition_col: str) -> None:
    spark = reports.sparkSession
    if Storage(spark, path).names(path):
        stored = prefilter(
            spark.read.schema(reports.schema).parquet(path),
            reports.select(partition_col).distinct(),
        )
        reports = reports.join(stored.select("report_id"), "report_id", "left_anti")
    write_by_folder(reports, path, partition_col, mode="append")
