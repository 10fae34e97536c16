"""Accident alerts for vehicles that are stationary at one location for several consecutive reports.

There are two detection rules. The *count rule* checks a vehicle's consecutive stationary reports. The *window rule*
checks all of its reports in a sliding time window. They agree on a clean feed, and differ where clocks drift, ids are
shared or reports are corrected.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    explode,
    expr,
    lit,
    shiftright,
    struct,
)

from milepost.functions.arithmetic import bucket, buckets_between, span
from milepost.functions.event_time import CLOCK, clock, time_window, window_start
from milepost.functions.road import is_stationary
from milepost.plans.timeline import with_bounded_window_columns
from milepost.rules import ACCIDENT_RULE, AccidentRule
from milepost.schemas import PLACE_KEYS, REPORT_FIELDS

# Alert output columns, in order.
ALERT_FIELDS = ("time1", "time2", "vid", "xway", "seg", "dir", "pos")
WINDOW_ALERT_FIELDS = (
    "vid",
    "window_start",
    "time1",
    "time2",
    "xway",
    "seg",
    "dir",
    "pos",
)


def filter_stationary_reports(reports: DataFrame) -> DataFrame:
    """Return the reports of stationary vehicles in any lane. Also supports streaming DataFrames."""
    return reports.where(is_stationary())


def place_range_aggregates(
    first_place: Column | str, last_place: Column | str
) -> list[Column]:
    """Return the aggregates `first_place` and `last_place`: the minimum and maximum location in a group."""
    return [
        F.min(first_place).alias("first_place"),
        F.max(last_place).alias("last_place"),
    ]


def standing_seconds(reports: DataFrame) -> DataFrame:
    """Aggregate stationary reports to one row per vehicle and second, with the minimum and maximum location.

    This is all that the count rule needs, so a shared id stationary at thousands of locations at once, or a heavily
    duplicated report, is reduced to one row per second before the shuffle.
    """
    place = struct(*PLACE_KEYS)
    return (
        filter_stationary_reports(reports)
        .groupBy("vid", "time_s")
        .agg(*place_range_aggregates(place, place))
    )


def count_rule_alerts(
    df: DataFrame, stationary_seconds: Sequence[Column], rule: AccidentRule
) -> DataFrame:
    """Apply the count rule to rows that each hold a vehicle's consecutive `stationary_seconds`, oldest first.

    A vehicle's reports are ordered by time and then by location. A run at one location must therefore start with the
    last report of a second, end with the first report of a second, and have no other location in the seconds between.
    """
    earliest = stationary_seconds[0]
    latest = stationary_seconds[-1]
    place = latest["first_place"]
    is_alert = (span(earliest["time_s"], latest["time_s"]) == rule.span_s) & (
        earliest["last_place"] == place
    )
    for second in stationary_seconds[1:-1]:
        is_alert &= (second["first_place"] == place) & (second["last_place"] == place)
    alert_cols = {
        "time1": earliest["time_s"],
        "time2": latest["time_s"],
        **{name: place[name] for name in PLACE_KEYS},
    }
    return df.where(is_alert).withColumns(alert_cols).select(*ALERT_FIELDS)


def alerts_from_stationary_seconds(
    standing: DataFrame, rule: AccidentRule = ACCIDENT_RULE
) -> DataFrame:
    """Apply the count rule to the output of `standing_seconds`."""
    current_second = struct("time_s", "first_place", "last_place")
    lags = {
        f"ago_{offset}": F.lag(current_second, offset)
        for offset in range(rule.n_reports - 1, 0, -1)
    }
    lagged = with_bounded_window_columns(
        standing,
        ["vid"],
        lambda window: {name: lag.over(window) for name, lag in lags.items()},
        back=rule.span_s,
    )
    return count_rule_alerts(lagged, [*map(col, lags), current_second], rule)


def accident_alerts(
    reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE
) -> DataFrame:
    """Return an alert for each run of consecutive stationary reports at one location spanning exactly `rule.span_s`.

    Alerts overlap: with the default rule, ten reports 30 s apart produce seven alerts.
    """
    return alerts_from_stationary_seconds(standing_seconds(reports), rule)


def window_rule_alerts(
    df: DataFrame, rule: AccidentRule, *, keep_window: bool = False
) -> DataFrame:
    """Apply the window rule to a batch or stream of deduplicated stationary reports with a `CLOCK` column.

    A row with a null location represents a non-stationary report and invalidates its windows. `keep_window` retains
    the grouping column `window` for chained streaming aggregations.
    """
    is_same_place = lit(True)
    for name in PLACE_KEYS:
        is_same_place &= F.min(name) == F.max(name)
    is_alert = (
        (count("*") == rule.n_reports)
        & (count("pos") == rule.n_reports)
        & is_same_place
    )
    return (
        df.groupBy("vid", time_window(rule.window))
        .agg(
            is_alert.alias("is_alert"),
            F.min("time_s").alias("time1"),
            F.max("time_s").alias("time2"),
            *(F.min(name).alias(name) for name in PLACE_KEYS),
        )
        .where("is_alert")
        .withColumn("window_start", window_start())
        .select(*WINDOW_ALERT_FIELDS, *(["window"] if keep_window else []))
    )


def accident_windows(
    reports: DataFrame,
    rule: AccidentRule = ACCIDENT_RULE,
    *,
    standing: DataFrame | None = None,
) -> DataFrame:
    """Return an alert per vehicle and window with exactly `rule.n_reports` distinct reports, all stationary at one location.

    Candidate alerts come from the few stationary reports; `standing` may supply a cheaper table containing all of them.
    Other reports can only invalidate a candidate, so they are reduced to one bit per vehicle and slide interval before
    the shuffle.
    """
    standing = filter_stationary_reports(reports if standing is None else standing)
    candidate_alerts = window_rule_alerts(
        standing.select(*REPORT_FIELDS, clock("time_s").alias(CLOCK)).distinct(), rule
    )
    movement_bitmaps = (
        reports.where(~is_stationary())
        .select("vid", bucket("time_s", rule.interval_s).alias("slide"))
        .groupBy("vid", shiftright("slide", 6).alias("word"))
        .agg(expr("bit_or(shiftleft(1L, CAST(slide & 63 AS int)))").alias("moved"))
    )
    slides = buckets_between(
        "window_start", col("window_start") + rule.span_s, rule.interval_s
    )
    return (
        candidate_alerts.withColumn("slide", explode(slides))
        .withColumn("word", shiftright("slide", 6))
        .join(movement_bitmaps.hint("merge"), ["vid", "word"], "left")
        .groupBy(*WINDOW_ALERT_FIELDS)
        .agg(
            expr("count_if(bit_get(moved, CAST(slide & 63 AS int)) = 1)").alias(
                "n_spoilt"
            )
        )
        .where("n_spoilt = 0")
        .drop("n_spoilt")
    )


def compare_rules(reports: DataFrame, rule: AccidentRule = ACCIDENT_RULE) -> DataFrame:
    """Return every alert from either rule, with `by_count` and `by_window` flagging which rules raised it."""
    alert_keys = ("vid", "time1", "time2")
    count_alerts = accident_alerts(reports, rule).select(
        *alert_keys, lit(True).alias("counted")
    )
    window_alerts = accident_windows(reports, rule).select(
        *alert_keys, lit(False).alias("counted")
    )
    return (
        count_alerts.unionByName(window_alerts)
        .groupBy(*alert_keys)
        .agg(
            bool_or("counted").alias("by_count"),
            bool_or(~col("counted")).alias("by_window"),
        )
    )
