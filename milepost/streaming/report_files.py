"""Streaming traffic analysis: watch a directory of raw report files and update all findings incrementally.

There is no watermark. Late reports are always processed, and any findings that they invalidate are retracted.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from milepost.jobs.incremental import (
    ACCIDENT_ALERTS,
    ZONE_FINES,
    update_accident_alerts,
    update_zone_fines,
)
from milepost.jobs.report_files import combine_findings
from milepost.operators.accidents import filter_stationary_reports
from milepost.operators.parsing import get_rejected_lines, validate_report_lines
from milepost.operators.speeding import speed_fines
from milepost.rules import ENFORCEMENT, Enforcement
from milepost.schemas import REPORT_FIELDS, REPORT_SCHEMA
from milepost.session import run_concurrently
from milepost.sources.files import BATCH_BYTES, SPLIT, read_line_stream
from milepost.sources.ledger import Ledger, Step, Table
from milepost.sources.workspace import cached
from milepost.streaming.lines import QUARANTINE
from milepost.streaming.sinks import apply_batches

SPEED_FINES = Table("speed_fines", REPORT_SCHEMA, file_format="csv")
STATIONARY_EXPORT = Table("stationary_vehicles", REPORT_SCHEMA, file_format="csv")
REPORT_EXPORT = Table("reports", REPORT_SCHEMA, file_format="csv")


def watch_report_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: Enforcement = ENFORCEMENT,
    *,
    available_now: bool = False,
    batch_bytes: int | None = BATCH_BYTES,
) -> StreamingQuery:
    """Start or resume the analysis of files arriving in `input_dir`, writing to a ledger in `output_dir`."""
    lines = read_line_stream(spark, input_dir, batch_bytes).drop(SPLIT)
    update = partial(update_findings, rules=rules)
    return apply_batches(
        lines, Ledger(spark, output_dir), update, available_now=available_now
    )


def update_findings(
    step: Step, lines: DataFrame, rules: Enforcement = ENFORCEMENT
) -> None:
    """Parse a batch of lines once, and update all output tables from the result."""
    with cached(validate_report_lines(lines)) as validated_lines:
        step.write(
            QUARANTINE,
            get_rejected_lines(
                validated_lines.where("NOT is_report").select(*lines.columns)
            ),
        )
        reports = validated_lines.where("is_report").select(*REPORT_FIELDS)
        run_concurrently(
            lines.sparkSession,
            lambda: update_accident_alerts(step, reports, rules.accident),
            lambda: update_zone_fines(step, reports, rules.zone),
            lambda: step.write(
                SPEED_FINES, speed_fines(reports, rules.speed_limit_mph)
            ),
            lambda: step.write(STATIONARY_EXPORT, filter_stationary_reports(reports)),
            lambda: step.write(REPORT_EXPORT, reports),
        )


def read_current_findings(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the findings as of the last committed micro-batch."""
    ledger = Ledger(spark, output_dir)
    if not ledger.storage.exists(output_dir):
        raise FileNotFoundError(f"no analysis has written to {output_dir}")
    return combine_findings(
        ledger.read(SPEED_FINES), ledger.read(ZONE_FINES), ledger.read(ACCIDENT_ALERTS)
    )
