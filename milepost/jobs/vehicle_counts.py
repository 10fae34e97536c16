"""Approximate distinct vehicle counts per segment, highway and network, from stored sketches instead of raw reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
)

from milepost.plans.groups import rollup_level
from milepost.sources.ledger import Ledger, Table

# HyperLogLog sketches with 2^14 registers: at most 16 KiB each, with a standard error of 0.8%.
SKETCH_BITS = 14

SUMMARIES = Table(
    "vehicle_summaries",
    "delivery int, xway bigint, seg int, n_reports bigint, vehicles binary",
)


def store_summaries(reports: DataFrame, ledger: Ledger) -> None:
    """Store per-segment summaries for all unprocessed deliveries in a single pass."""
    with ledger.step() as step:
        processed_deliveries = step.notes.get("deliveries", [])
        summaries = step.write(
            SUMMARIES,
            reports.where(~col("delivery").isin(processed_deliveries))
            .groupBy("delivery", "xway", "seg")
            .agg(
                count("*").alias("n_reports"),
                hll_sketch_agg("vid", SKETCH_BITS).alias("vehicles"),
            ),
        )
        new_deliveries = [
            row.delivery for row in summaries.select("delivery").distinct().collect()
        ]
        step.notes["deliveries"] = sorted(processed_deliveries + new_deliveries)


def estimate_vehicles(summaries: DataFrame) -> DataFrame:
    """Roll up any set of summaries into exact report counts and approximate distinct vehicle counts per level."""
    return (
        summaries.rollup("xway", "seg")
        .agg(
            rollup_level("segment", "highway", "network"),
            F.sum("n_reports").alias("n_reports"),
            hll_sketch_estimate(hll_union_agg("vehicles")).alias("est_vehicles"),
        )
        .select("level", "xway", "seg", "n_reports", "est_vehicles")
    )
