"""Logistic regression on bounded features, trained from a single aggregation pass over historical data."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, rint, zeroifnull

from millwatch.functions.columns import alias_columns
from millwatch.functions.numbers import clamp
from millwatch.session import materialize

_GRID_STEPS = 20

# L2 regularisation strength. It stabilises fits on small datasets and has less effect as the data grows.
_PRIOR_STRENGTH = 0.5


def ramp(value: Column, start: float, end: float) -> Column:
    """Scale ``value`` linearly from 0 at ``start`` to 1 at ``end``, clamped to [0, 1]. Null and NaN map to 0.

    Clamping prevents out-of-range sensor values from distorting the fit.
    """
    return zeroifnull(clamp((value - start) / (end - start), 0.0, 1.0))


def fit_classifier(
    df: DataFrame,
    features: Mapping[str, Column],
    label: Column,
    classes: int,
    patience: int = 5000,
) -> PipelineModel:
    """Fit a classifier that predicts ``label``, a zero-based class index, from features in [0, 1].

    Features are quantised to steps of 1/20 and identical examples are aggregated into one weighted row. Every row
    contributes, but the cost per iteration does not grow with the data. Each class also gets a pseudocount of 0.5,
    so unseen classes have a small nonzero probability. Raises ``RuntimeError`` if the fit has not converged after
    ``patience`` iterations.
    """
    observed_examples = df.select(
        *_quantize_features(features),
        label.cast("double").alias("label"),
        lit(1.0).alias("weight"),
    )
    pseudo_examples = df.sparkSession.range(classes, numPartitions=1).select(
        *[lit(0.0)] * len(features), "id", lit(0.5)
    )
    training = materialize(
        observed_examples.union(pseudo_examples)
        .groupBy(*features, "label")
        .agg(F.sum("weight").alias("weight"))
    )
    reg_param = _PRIOR_STRENGTH / training.agg(F.sum("weight")).first()[0]
    stages = [
        VectorAssembler(inputCols=list(features), outputCol="features"),
        LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=patience,
            tol=1e-4,
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    if model.stages[-1].summary.totalIterations >= patience:
        raise RuntimeError(
            f"the classifier has not converged after {patience} iterations"
        )
    return model


def with_probabilities(
    model: PipelineModel, df: DataFrame, features: Mapping[str, Column]
) -> DataFrame:
    """Add ``chances``, an array of class probabilities. Supports streaming DataFrames."""
    scored = model.transform(df.select("*", *_quantize_features(features)))
    return scored.select(
        *df.columns, vector_to_array(col("probability")).alias("chances")
    )


def _quantize_features(features: Mapping[str, Column]) -> list[Column]:
    return alias_columns(
        {
            name: rint(value * _GRID_STEPS) / _GRID_STEPS
            for name, value in features.items()
        }
    )
