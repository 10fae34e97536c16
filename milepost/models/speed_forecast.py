"""Forecast each segment's mean speed one minute ahead.

Vehicles that will be in a segment next minute are upstream of it now, and jams propagate back from downstream. The
model learns how far to adjust the previous minute's speed towards the speeds of those neighbouring segments.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    inline,
    lit,
    sqrt,
    struct,
    when,
)

from milepost.functions.arithmetic import as_long
from milepost.functions.road import heading
from milepost.models.training import fit_and_save, with_estimate
from milepost.operators.segments import CELL_KEYS, mean_spd, aggregate_minute_cells
from milepost.rules import FREE_FLOW_MPH, JAM_MPH, MAX_PLAUSIBLE_MPH
from milepost.schemas import CARRIAGEWAY_KEYS

# Cell offsets from the forecast target, as (segments upstream, minutes earlier).
_BASE_OFFSETS = {"target": (0, 0), "previous": (0, 1)}
_NEIGHBOUR_OFFSETS = {
    "earlier": (0, 2),
    "upstream": (1, 1),
    "far_upstream": (2, 1),
    "downstream": (-1, 1),
}

FEATURES = (
    *(
        f"{name}_{state}"
        for name in _NEIGHBOUR_OFFSETS
        for state in ("flowing", "jammed")
    ),
    "error_codes",
    "off_free_flow",
    "thin_sample",
    "jammed",
)


def build_forecast_examples(reports: DataFrame) -> DataFrame:
    """Return `avg_spd`, `previous_spd` and `FEATURES` for each cell whose segment has data for the previous minute.

    Each cell is exploded to the keys of the cells that use it as a neighbour, so one aggregation replaces a join per
    neighbour. Features only come from earlier minutes.
    """
    plausible_spd = when(col("spd").between(0, MAX_PLAUSIBLE_MPH), col("spd"))
    role_offsets = (
        struct(
            lit(role).alias("role"),
            lit(segs).alias("segs"),
            lit(minutes).alias("minutes"),
        )
        for role, (segs, minutes) in (_BASE_OFFSETS | _NEIGHBOUR_OFFSETS).items()
    )

    def get_role_value(role: str, value: Column) -> Column:
        return F.max(when(col("role") == role, value))

    pivoted = (
        aggregate_minute_cells(reports, avg(plausible_spd).alias("clean_spd"))
        .select("*", inline(array(*role_offsets)))
        .groupBy(
            *CARRIAGEWAY_KEYS,
            (as_long("seg") + heading() * col("segs")).try_cast("int").alias("seg"),
            (col("minute_no") + col("minutes")).alias("minute_no"),
        )
        .agg(
            get_role_value("target", mean_spd()).alias("avg_spd"),
            get_role_value("previous", mean_spd()).alias("previous_spd"),
            get_role_value("previous", col("n_reports")).alias("n_previous"),
            *(
                get_role_value(role, col("clean_spd")).alias(role)
                for role in ("previous", *_NEIGHBOUR_OFFSETS)
            ),
        )
        .dropna(subset=["avg_spd", "previous_spd"])
    )

    baseline_spd = coalesce("previous", lit(FREE_FLOW_MPH))
    is_jammed = (baseline_spd < JAM_MPH).cast("int")
    features = {
        "error_codes": baseline_spd - col("previous_spd"),
        "off_free_flow": FREE_FLOW_MPH - baseline_spd,
        "thin_sample": (FREE_FLOW_MPH - baseline_spd) / sqrt("n_previous"),
        "jammed": is_jammed,
    }
    for name in _NEIGHBOUR_OFFSETS:
        spd_delta = coalesce(col(name) - baseline_spd, lit(0.0))
        features |= {
            f"{name}_flowing": spd_delta * (1 - is_jammed),
            f"{name}_jammed": spd_delta * is_jammed,
        }
    return pivoted.withColumns(features).select(
        *CELL_KEYS, "previous_spd", "avg_spd", *FEATURES
    )


def train_speed_forecast(examples: DataFrame, model_path: str) -> PipelineModel:
    """Fit and save a linear regression of the change in speed, solved exactly in one pass over the examples."""
    labelled = examples.withColumn("label", col("avg_spd") - col("previous_spd"))
    return fit_and_save(
        labelled,
        FEATURES,
        LinearRegression(solver="normal", regParam=0.01),
        model_path,
        untrained=0.0,
    )


def predict_speeds(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `predicted_spd`, the previous minute's speed plus the predicted change."""
    predicted_spd = col("previous_spd") + col("estimate")
    return (
        with_estimate(model, examples)
        .withColumn("predicted_spd", predicted_spd)
        .drop("estimate")
    )
