"""Retention for the position report archive: purge expired reports unless they are evidence of a fine or accident."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, explode, expr, lit, when

from milepost.functions.arithmetic import bucket, buckets_between
from milepost.functions.road import is_complete, is_speeding
from milepost.operators.accidents import filter_stationary_reports
from milepost.operators.stops import vehicle_stops
from milepost.operators.zones import crossing_fines, filter_zone_reports
from milepost.plans.joins import broadcast_if_small
from milepost.rules import DAY_S, ENFORCEMENT, HOUR_S, MAX_REPORT_GAP_S, Enforcement
from milepost.schemas import CARRIAGEWAY_KEYS, PLACE_KEYS, TABLE_SCHEMAS
from milepost.sources.ledger import Ledger, Table
from milepost.sources.workspace import materialize

RETENTION_S = 7 * DAY_S

# `evidence_of` is set when a purge retains an expired report.
ARCHIVE = Table(
    "archive",
    f"{TABLE_SCHEMAS['position_reports']}, evidence_of string",
    partition=f"floor(time_s / {HOUR_S})",
)


def store_reports(reports: DataFrame, ledger: Ledger) -> None:
    """Append reports to the archive, skipping those that have no timestamp or are already archived."""
    incoming = reports.where("time_s IS NOT NULL").withColumn(
        "evidence_of", lit(None).cast("string")
    )
    if ledger.partitions(ARCHIVE):
        incoming = incoming.join(
            ledger.entries(ARCHIVE, ARCHIVE.partitions_of(incoming)),
            "report_id",
            "left_anti",
        )
    with ledger.step() as step:
        step.write(ARCHIVE, incoming)


def purge_reports(
    ledger: Ledger, retention_s: int = RETENTION_S, rules: Enforcement = ENFORCEMENT
) -> list[str]:
    """Delete reports more than `retention_s` older than the latest report, unless they are evidence.

    Only hourly partitions with rows to delete or label are rewritten. The rewrite is atomic, so a failed purge changes
    nothing. Superseded files are deleted if this ledger instance wrote them. Those from earlier runs are no longer
    referenced, and their directories are returned for manual cleanup.
    """
    if retention_s < 0:
        raise ValueError(
            f"the retention period must not be negative, got {retention_s}"
        )
    hours = ledger.partitions(ARCHIVE)
    if not hours:
        return []
    cutoff_s = (
        ledger.entries(ARCHIVE, {max(hours)}).agg(F.max("time_s")).first()[0]
        - retention_s
    )
    # Whether an expired report is evidence depends on later reports within this lookahead.
    lookahead_s = max(
        rules.zone.min_legal_s + MAX_REPORT_GAP_S, rules.accident.window.length_s
    )
    candidates = ledger.entries(
        ARCHIVE, {hour for hour in hours if hour * HOUR_S <= cutoff_s + lookahead_s}
    )

    with ledger.step() as step:
        step.notes["cutoff_s"] = cutoff_s
        labelled = with_evidence(
            candidates.withColumnRenamed("evidence_of", "marked_as"), rules
        )
        is_expired = col("time_s") < cutoff_s
        changed = ARCHIVE.partitions_of(
            labelled.where(is_expired & expr("(evidence_of = marked_as) IS NOT TRUE"))
        )
        superseded_dirs = ledger.folders(ARCHIVE, changed)
        if changed:
            is_retained = expr(ARCHIVE.partition).isin(changed) & (
                ~is_expired | col("evidence_of").isNotNull()
            )
            step.rewrite(ARCHIVE, labelled.where(is_retained), changed)
    ledger.reclaim()
    return [path for path in superseded_dirs if ledger.storage.exists(path)]


def retained_reports(ledger: Ledger) -> DataFrame:
    """Return the archived reports with `kept_for` set to `recent` or to the evidence type from the last purge."""
    is_expired = col("time_s") < lit(ledger.notes.get("cutoff_s"))
    retention_reason = coalesce(when(is_expired, col("evidence_of")), lit("recent"))
    return (
        ledger.read(ARCHIVE)
        .withColumn("kept_for", retention_reason)
        .drop("evidence_of")
    )


def with_evidence(reports: DataFrame, rules: Enforcement = ENFORCEMENT) -> DataFrame:
    """Add `evidence_of`: the first of `speed`, `accident` and `average_speed` that applies to a complete report."""
    complete = reports.where(is_complete())
    accidents = vehicle_stops(complete, rules.accident).where("is_accident")
    accident_report_ids = _report_ids_in_series(
        filter_stationary_reports(complete), accidents, ["vid", *PLACE_KEYS]
    )
    fine_report_ids = _report_ids_in_series(
        filter_zone_reports(complete, rules.zone),
        crossing_fines(complete, rules.zone),
        ["vid", *CARRIAGEWAY_KEYS],
    )
    evidence = (
        accident_report_ids.withColumn("is_accident", lit(True))
        .union(fine_report_ids.withColumn("is_accident", lit(False)))
        .groupBy("report_id")
        .agg(
            when(bool_or("is_accident"), "accident")
            .otherwise("average_speed")
            .alias("evidence_of")
        )
    )
    is_fined = is_complete() & is_speeding(rules.speed_limit_mph)
    return reports.join(
        broadcast_if_small(materialize(evidence)), "report_id", "left"
    ).withColumn("evidence_of", when(is_fined, "speed").otherwise(col("evidence_of")))


def _report_ids_in_series(
    reports: DataFrame, series: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the report ids from `time1` to `time2` of each series. Time buckets limit skew from shared vehicle ids."""
    buckets = series.select(
        *join_keys,
        "time1",
        "time2",
        explode(buckets_between("time1", "time2", MAX_REPORT_GAP_S)),
    )
    return (
        reports.withColumn("slot", bucket("time_s", MAX_REPORT_GAP_S))
        .join(
            buckets.withColumnRenamed("col", "slot").hint("merge"), [*join_keys, "slot"]
        )
        .where("time_s BETWEEN time1 AND time2")
        .select("report_id")
    )
