"""Deduplicate resent reports in a stream, so that one report never produces duplicate fines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, lit
from pyspark.sql.streaming import StreamingQuery

from milepost.functions.event_time import CLOCK
from milepost.functions.road import is_complete
from milepost.schemas import REPORT_FIELDS
from milepost.sources.ledger import Ledger, Step, Table
from milepost.streaming.feed import with_watermark
from milepost.streaming.sinks import apply_batches
from milepost.streaming.traffic import report_time

DISTINCT_REPORTS = Table(
    "distinct_reports",
    "time_s int, vid bigint, spd int, xway bigint, lane int, dir int, seg int, pos int",
)


def start_deduplication(
    reports: DataFrame,
    ledger: Ledger,
    lateness_s: int | None = None,
    *,
    available_now: bool = False
) -> StreamingQuery:
    """Append each distinct complete report once, in the micro-batch in which it first arrives.

    State is retained indefinitely unless `lateness_s` sets a watermark, which also drops late reports. On a stream,
    `dropDuplicates` would shuffle every duplicate of a report to one task. An aggregation combines them before the
    shuffle, and a report is new if its minimum and maximum batch timestamps are equal.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across retries.
    reports = reports.withColumn("batch_time", current_timestamp())
    if lateness_s is None:
        grouped_reports = reports.where(is_complete()).groupBy(*REPORT_FIELDS)
    else:
        watermarked_reports = with_watermark(
            reports, report_time(), lit(True), lateness_s=lateness_s, run_out_s=0
        )
        grouped_reports = watermarked_reports.groupBy(*REPORT_FIELDS, CLOCK)
    new_reports = grouped_reports.agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    ).where("is_new")

    def append_batch(step: Step, batch: DataFrame) -> None:
        step.write(DISTINCT_REPORTS, batch)

    return apply_batches(
        new_reports, ledger, append_batch, "update", available_now=available_now
    )
