"""Validate and clean position reports before fines are computed."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import bit_xor, col, count, isnull, lit, when, xxhash64

from milepost.operators.cleaning import KEPT, classify_reports, seg_from_position
from milepost.schemas import TABLE_SCHEMAS
from milepost.sources.ledger import Ledger, Table

CLEAN_REPORTS = Table("reports", TABLE_SCHEMAS["position_reports"], snapshot=True)
REJECTED_REPORTS = Table(
    "quarantine", f"{TABLE_SCHEMAS['position_reports']}, outcome string", snapshot=True
)


def clean_reports(reports: DataFrame, ledger: Ledger) -> None:
    """Write valid reports with corrected segments, and quarantine the rest unchanged with their `outcome`.

    A new report can change the outcome of an existing one, so each run overwrites both tables atomically. Rerunning
    with the same input as the previous run is a no-op.
    """
    reports = CLEAN_REPORTS.conform(reports)
    null_flags = (isnull(name) for name in reports.columns)
    metrics = [
        count("*").alias("n_reports"),
        bit_xor(xxhash64(*reports.columns, *null_flags)).alias("checksum"),
    ]
    # Counting reads no columns, so compare row counts first and only scan for the checksum when they match.
    prev_metrics = ledger.notes.get("content")
    if (
        prev_metrics
        and prev_metrics[0] == reports.count()
        and prev_metrics == list(reports.agg(*metrics).first())
    ):
        return
    is_valid = col("outcome") == KEPT
    observation = Observation()
    with ledger.step() as step:
        classified = classify_reports(
            reports.observe(observation, *metrics), among=reports
        )
        classified = classified.withColumn(
            "seg", when(is_valid, seg_from_position()).otherwise(col("seg"))
        )
        has_rows = step.sift(
            classified, "outcome", KEPT, CLEAN_REPORTS, REJECTED_REPORTS
        )
        # Spark optimizes an empty join out of the plan, which also removes the observation.
        step.notes["content"] = (
            [observation.get["n_reports"], observation.get["checksum"]]
            if has_rows
            else [0, None]
        )


def read_cleaning_outcomes(ledger: Ledger) -> DataFrame:
    """Return the cleaning outcome of every report, with `clean_seg` populated for valid reports."""
    valid_reports = ledger.read(CLEAN_REPORTS).withColumns(
        {"outcome": lit(KEPT), "clean_seg": col("seg")}
    )
    outcomes = valid_reports.unionByName(
        ledger.read(REJECTED_REPORTS), allowMissingColumns=True
    )
    return outcomes.select("report_id", "vid", "time_s", "outcome", "clean_seg")
