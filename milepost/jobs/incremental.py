"""Incrementally update stored tables from new reports, including arbitrarily late ones.

Every `update_*` function is a ledger `Update`: run it per delivery with `apply_deliveries`, or per
micro-batch with `milepost.streaming.sinks.apply_batches`. Incomplete reports are excluded from the results.
"""

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_prepend,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    lit,
    posexplode,
    struct,
    when,
)

from milepost.functions.arithmetic import bucket, buckets_between, span, as_long
from milepost.functions.road import is_complete
from milepost.operators import zones
from milepost.operators.accidents import (
    ALERT_FIELDS,
    alerts_from_stationary_seconds,
    place_range_aggregates,
    standing_seconds,
    filter_stationary_reports,
)
from milepost.operators.stops import STOP_FIELDS
from milepost.operators.tracks import current_reports
from milepost.plans.groups import get_latest_per_key, get_top_k_per_key
from milepost.plans.joins import prefilter
from milepost.rules import (
    ACCIDENT_RULE,
    CONTROL_ZONE,
    HOUR_S,
    REPORT_INTERVAL_S,
    AccidentRule,
    Zone,
)
from milepost.schemas import PLACE_KEYS, TABLE_SCHEMAS
from milepost.session import bounded_tasks, run_concurrently, get_shuffle_partitions
from milepost.sources.ledger import Ledger, Step, Table, Update
from milepost.sources.workspace import materialize

# Up to this size on disk, shuffling the whole stored table is cheaper than computing the keys to prefilter it by.
SMALL_TABLE_BYTES = 16 * 2**20

# Target rows per shuffle partition for upserts. Nearly every report has a unique key, so size by input row count.
UPSERT_TASK_ROWS = 250_000

# Partition expressions for stored tables: event-time hour, or ranges of about a million vehicle IDs modulo 256.
HOUR_PARTITION = f"floor(time_s / {HOUR_S})"
VEHICLE_PARTITION = "pmod(shiftright(bigint(vid), 20), 256)"


def apply_deliveries(reports: DataFrame, ledger: Ledger, update: Update) -> list[int]:
    """Apply unprocessed deliveries in ascending order, one ledger step each, and return their IDs."""
    row_counts = dict(reports.groupBy("delivery").count().collect())
    return [
        delivery
        for delivery in sorted(row_counts)
        if ledger.apply(
            delivery,
            reports.where(col("delivery") == delivery),
            update,
            n_rows=row_counts[delivery],
        )
    ]


def read_rows_for_keys(
    step: Step, table: Table, keys: DataFrame, partitions: set[int] | None = None
) -> DataFrame:
    """Read a superset of the entries matching `keys`, so a small step avoids scanning or shuffling a large table.

    The scan is pruned to `partitions`, which defaults to the partitions containing the keys.
    """
    ledger = step.ledger
    if partitions is None and table.partition and len(ledger.partitions(table)) > 1:
        partitions = table.partitions_of(keys)
    paths = ledger.folders(table, partitions)
    if sum(map(ledger.storage.size, paths)) <= SMALL_TABLE_BYTES:
        return ledger.scan(table, paths)
    return prefilter(ledger.scan(table, paths), materialize(keys.distinct()))


def repartition_by_vehicle(rows: DataFrame) -> DataFrame:
    """Repartition a few rows per vehicle by `VEHICLE_PARTITION`, so each task writes only some table partitions."""
    return rows.repartition(
        get_shuffle_partitions(rows.sparkSession), expr(VEHICLE_PARTITION)
    )


def _make_changelog_merge(fields: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Build the merge function for a changelog of full rows, each marked `added` or `removed`."""

    def merge(changes: DataFrame) -> DataFrame:
        net_count = F.sum(when(col("change_kind") == "added", 1).otherwise(-1))
        active_rows = (
            changes.groupBy(*fields)
            .agg(net_count.alias("balance"))
            .where("balance > 0")
        )
        return active_rows.select(lit("added").alias("change_kind"), *fields)

    return merge


def _time_lower_bound(rows: DataFrame, margin_s: int) -> Column:
    """Return the minimum `time_s` minus a margin. Filtering on it enables data skipping for a table's older files."""
    return rows.select(as_long(F.min("time_s")) - margin_s).scalar()


REPORT_STORE = Table(
    "reports",
    TABLE_SCHEMAS["position_reports"],
    merge=current_reports,
    partition=HOUR_PARTITION,
)
INCOMPLETE_REPORTS = Table("quarantine", TABLE_SCHEMAS["position_reports"])


def update_report_store(step: Step, reports: DataFrame) -> None:
    """Upsert reports by vehicle and time, keeping the last one received. Reports with nulls are quarantined."""
    with bounded_tasks(reports.sparkSession, ceil(step.n_rows / UPSERT_TASK_ROWS)):
        run_concurrently(
            reports.sparkSession,
            lambda: step.write(
                REPORT_STORE, current_reports(reports.where(is_complete()))
            ),
            lambda: step.write(INCOMPLETE_REPORTS, reports.where(~is_complete())),
        )


def _latest_positions(reports: DataFrame) -> DataFrame:
    return get_top_k_per_key(
        reports, ["vid"], [desc("time_s"), desc("report_id")], 1
    ).drop("rank_no")


POSITIONS = Table(
    "positions",
    "report_id bigint, time_s int, vid bigint, spd int, xway bigint, lane int, dir int, seg int, pos int",
    merge=_latest_positions,
    partition=VEHICLE_PARTITION,
)


def update_positions(step: Step, reports: DataFrame) -> None:
    """Upsert each vehicle's latest report. A late report never replaces a newer one."""
    step.write(
        POSITIONS,
        repartition_by_vehicle(_latest_positions(reports.where(is_complete()))),
    )


_SIGHTING_AGGREGATES = {
    "time1": F.min,
    "time2": F.max,
    "low_seg": F.min,
    "high_seg": F.max,
}
_FINE_SCHEMA = "vid bigint, change_kind string, time1 int, time2 int, elapsed_s bigint"


def _merge_sightings(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    return rows.groupBy("vid").agg(
        *(agg(name).alias(name) for name, agg in _SIGHTING_AGGREGATES.items()),
        *extra_aggs,
    )


ZONE_SIGHTINGS = Table(
    "zone_sightings",
    "vid bigint, time1 int, time2 int, low_seg int, high_seg int",
    merge=_merge_sightings,
    partition=VEHICLE_PARTITION,
)
ZONE_FINES = Table(
    "average_speed_fines",
    f"step_no bigint, {_FINE_SCHEMA}",
    merge=lambda changes: get_latest_per_key(changes, ["vid"], "step_no").where(
        "change_kind != 'withdrawn'"
    ),
    partition=VEHICLE_PARTITION,
)
ZONE_FINE_LOG = Table("average_speed_fine_log", f"delivery int, {_FINE_SCHEMA}")


def update_zone_fines(
    step: Step, reports: DataFrame, zone: Zone = CONTROL_ZONE
) -> None:
    """Update the average-speed fines and log each change as `issued`, `amended` or `withdrawn`.

    The state is four values per vehicle. A single aggregation computes both the previous and the updated state.
    """
    incoming = zones.filter_zone_reports(reports.where(is_complete()), zone).selectExpr(
        "vid",
        "time_s AS time1",
        "time_s AS time2",
        "seg AS low_seg",
        "seg AS high_seg",
        "false AS stored",
    )
    stored = read_rows_for_keys(
        step, ZONE_SIGHTINGS, incoming.select("vid")
    ).withColumn("stored", lit(True))
    prev_state = struct(
        *(
            agg(when(col("stored"), col(name))).alias(name)
            for name, agg in _SIGHTING_AGGREGATES.items()
        )
    )
    is_fined = zones.is_fined(zone)
    was_fined = zones.is_fined(zone, "before.")
    change_kind = (
        when(is_fined & ~was_fined, "issued")
        .when(was_fined & ~is_fined, "withdrawn")
        .when(is_fined & (zones.elapsed_s() != zones.elapsed_s("before.")), "amended")
    )
    changed = (
        _merge_sightings(stored.unionByName(incoming), prev_state.alias("before"))
        .where(struct(*_SIGHTING_AGGREGATES) != col("before"))
        .select("*", change_kind.alias("change_kind"), zones.elapsed_s())
    )
    changed = materialize(changed)
    fines = changed.where("change_kind IS NOT NULL")
    run_concurrently(
        reports.sparkSession,
        lambda: step.write(ZONE_SIGHTINGS, changed),
        lambda: step.write(ZONE_FINES, fines.withColumn("step_no", lit(step.number))),
        lambda: step.write(ZONE_FINE_LOG, fines.withColumn("delivery", lit(step.id))),
    )


_STOP_SCHEMA = "change_kind string, vid bigint, xway bigint, dir int, seg int, pos int, time1 int, time2 int"
STOPS = Table(
    "stops",
    _STOP_SCHEMA,
    merge=_make_changelog_merge(STOP_FIELDS),
    partition=VEHICLE_PARTITION,
)
STOP_LOG = Table("stop_log", f"delivery int, {_STOP_SCHEMA}")


def update_stops(
    step: Step, reports: DataFrame, gap_s: int = REPORT_INTERVAL_S
) -> None:
    """Update the stops and log each change as `added` or `removed`. Extending a stop logs both.

    New reports are pre-aggregated to one interval per `gap_s` bucket before the shuffle, then merged with stored
    stops within `gap_s` of them.
    """
    keys = ["vid", *PLACE_KEYS]
    stationary = filter_stationary_reports(reports.where(is_complete()))
    recent = read_rows_for_keys(step, STOPS, stationary.select(*keys)).where(
        col("time2") >= _time_lower_bound(stationary, gap_s)
    )
    stored = STOPS.merge(recent)
    new_intervals = stationary.groupBy(*keys, bucket("time_s", gap_s)).agg(
        F.min("time_s").alias("time1"), F.max("time_s").alias("time2")
    )
    intervals = stored.select(
        *STOP_FIELDS, struct("time1", "time2").alias("stored")
    ).unionByName(new_intervals.select(*STOP_FIELDS), allowMissingColumns=True)

    window_spec = Window.partitionBy(*keys).orderBy("time1")
    prev_max_end = F.max("time2").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged = (
        intervals.withColumn(
            "begins", coalesce(span(prev_max_end, "time1") > gap_s, lit(True))
        )
        .withColumn("time1", F.max(when(col("begins"), col("time1"))).over(window_spec))
        .groupBy(*keys, "time1")
        .agg(
            struct("time1", F.max("time2").alias("time2")).alias("stop"),
            collect_list("stored").alias("replaced"),
        )
    )
    changes = materialize(
        merged.where(~array_contains("replaced", col("stop")))
        .select(
            *keys,
            posexplode(array_prepend("replaced", col("stop"))).alias("index", "stop"),
        )
        .select(
            when(col("index") == 0, "added").otherwise("removed").alias("change_kind"),
            *keys,
            "stop.*",
        )
    )
    run_concurrently(
        reports.sparkSession,
        lambda: step.write(STOPS, changes),
        lambda: step.write(STOP_LOG, changes.withColumn("delivery", lit(step.id))),
    )


_LOCATION_TYPE = "struct<xway: bigint, dir: int, seg: int, pos: int>"


def _merge_stationary_seconds(seconds: DataFrame) -> DataFrame:
    return seconds.groupBy("vid", "time_s").agg(
        *place_range_aggregates("first_place", "last_place")
    )


STATIONARY_SECONDS = Table(
    "standing_seconds",
    f"vid bigint, time_s int, first_place {_LOCATION_TYPE}, last_place {_LOCATION_TYPE}",
    merge=_merge_stationary_seconds,
    partition=HOUR_PARTITION,
)
ACCIDENT_ALERTS = Table(
    "accidents",
    "change_kind string, time1 int, time2 int, vid bigint, xway bigint, seg int, dir int, pos int",
    merge=_make_changelog_merge(ALERT_FIELDS),
    partition=f"floor(time1 / {HOUR_S})",
)


def update_accident_alerts(
    step: Step, reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE
) -> None:
    """Update count-based accident alerts. A late report from another location within a streak retracts its alert.

    The rule is evaluated with and without the new reports, over the stored stationary seconds within `rule.span_s`
    of them. Unaffected alerts appear in both results and cancel out, leaving only the changes.
    """
    incoming = step.write(
        STATIONARY_SECONDS, standing_seconds(reports.where(is_complete()))
    )
    nearby_buckets = buckets_between(
        as_long("time_s") - rule.span_s, as_long("time_s") + rule.span_s, rule.span_s
    )
    hours = buckets_between(
        as_long("time_s") - rule.span_s, as_long("time_s") + rule.span_s, HOUR_S
    )
    hours = {hour for (hour,) in incoming.select(explode(hours)).distinct().collect()}
    stored = (
        read_rows_for_keys(step, STATIONARY_SECONDS, incoming.select("vid"), hours)
        .where(col("time_s") >= _time_lower_bound(incoming, rule.span_s))
        .withColumn("slot", bucket("time_s", rule.span_s))
        .join(
            incoming.select("vid", explode(nearby_buckets).alias("slot")).distinct(),
            ["vid", "slot"],
            "left_semi",
        )
        .drop("slot")
    )
    old_alerts = alerts_from_stationary_seconds(
        _merge_stationary_seconds(stored), rule
    ).withColumn("sign", lit(-1))
    new_alerts = alerts_from_stationary_seconds(
        _merge_stationary_seconds(stored.unionByName(incoming)), rule
    ).withColumn("sign", lit(1))
    changes = (
        old_alerts.unionByName(new_alerts)
        .groupBy(*ALERT_FIELDS)
        .agg(F.sum("sign").alias("sign"))
        .where("sign != 0")
    )
    change_kind = when(col("sign") > 0, "added").otherwise("removed")
    step.write(ACCIDENT_ALERTS, changes.withColumn("change_kind", change_kind))
