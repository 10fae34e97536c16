"""Shared training and scoring helpers for the supervised models."""

from collections.abc import Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def fit_and_save(
    examples: DataFrame,
    feature_cols: Sequence[str],
    estimator: Estimator,
    model_path: str,
    untrained: float,
) -> PipelineModel:
    """Fit an estimator to the `label` column and save the model for use with `PipelineModel.load`.

    If there are no examples, as on a newly opened highway, the model falls back to the constant prediction `untrained`.
    """
    if examples.isEmpty():
        stages = [
            SQLTransformer(
                statement=f"SELECT *, CAST({untrained} AS DOUBLE) AS prediction FROM __THIS__"
            )
        ]
    else:
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        stages = [assembler, estimator.fit(assembler.transform(examples))]
    PipelineModel(stages).save(model_path)
    # A freshly fitted model references its session through the training summary, and cannot be serialised for tasks
    # once that session has observed metrics. Reload the saved model, which has no summary.
    return PipelineModel.load(model_path)


def with_estimate(model: PipelineModel, examples: DataFrame) -> DataFrame:
    """Add `estimate`: a regression's prediction, or a classifier's positive-class probability."""
    scored = model.transform(examples)
    estimate = (
        vector_to_array(col("probability"))[1]
        if "probability" in scored.columns
        else col("prediction")
    )
    return scored.select(*examples.columns, estimate.alias("estimate"))
