"""Predict the most likely scrap reason from operating conditions."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_position, col, get, lit

from millwatch.functions.times import timestamp_or_now
from millwatch.models.classifiers import fit_classifier, ramp, with_probabilities
from millwatch.vocabulary import OPTIMAL_SPEED, SCRAP_CATEGORIES, SHIFTS

EXPORT_NAME = "scrap_reason_model"
REASONS = list(SCRAP_CATEGORIES)


def _features() -> dict[str, Column]:
    speed_deviation = F.abs(col("speed") - OPTIMAL_SPEED)
    return {
        "warm": ramp(col("temperature"), 50, 65),
        "hot": ramp(col("temperature"), 60, 80),
        "off_speed": ramp(speed_deviation, 0, 100),
        "far_off_speed": ramp(speed_deviation, 50, 300),
        **{
            f"{shift.lower()}_shift": col("shift").eqNullSafe(shift).cast("double")
            for shift in SHIFTS
        },
    }


def is_training_example(cutoff: datetime) -> Column:
    """Return whether a reading precedes ``cutoff`` and has scrap with a known reason. Never null."""
    is_labelled = (col("scrap_units") > 0) & col("scrap_reason").isin(REASONS)
    return (is_labelled & (col("timestamp") < timestamp_or_now(cutoff))).eqNullSafe(
        True
    )


def train(readings: DataFrame, cutoff: datetime) -> PipelineModel | None:
    """Fit a multinomial logistic regression, or return None if there are no training examples."""
    examples = readings.filter(is_training_example(cutoff))
    if examples.isEmpty():
        return None
    label = array_position(lit(REASONS), col("scrap_reason")) - 1
    return fit_classifier(examples, _features(), label, classes=len(REASONS))


def score(model: PipelineModel | None, readings: DataFrame) -> DataFrame:
    """Add ``predicted_reason`` and its probability, ``confidence``. Both are null if ``model`` is None."""
    if model is None:
        scored = readings.withColumn("chances", lit(None).cast("array<double>"))
    else:
        scored = with_probabilities(model, readings, _features())
    confidence = array_max("chances")
    reason = get(lit(REASONS), array_position("chances", confidence).cast("int") - 1)
    return scored.select(
        *readings.columns,
        reason.alias("predicted_reason"),
        confidence.alias("confidence"),
    )
