"""Predict the probability that a running machine is in the ERROR state at its next reading."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from millwatch.functions.numbers import clamp, is_finite
from millwatch.functions.readings import in_state
from millwatch.functions.times import timestamp_or_now
from millwatch.models.classifiers import fit_classifier, ramp, with_probabilities
from millwatch.operators.timeline import machine_timeline
from millwatch.vocabulary import CRITICAL_TEMPERATURE, ERROR, RUNNING

EXPORT_NAME = "error_risk_model"

_INPUT_COLUMNS = ("reading_id", "timestamp", "temperature", "alarm")

# Clip probabilities away from 0 and 1. Finite data cannot justify either, and one miss would give infinite log loss.
_MIN_RISK = 1e-6


def _features() -> dict[str, Column]:
    """Build features for a risk that is low at most temperatures and rises steeply near the critical temperature."""
    margin = col("temperature") - CRITICAL_TEMPERATURE
    return {
        "heat": ramp(margin, -55, 5),
        "hot": ramp(margin, -15, 5),
        "near_limit": ramp(margin, -5, 5),
        "over_limit": ramp(margin, -1, 1),
        "alarm_on": col("alarm").eqNullSafe(True).cast("double"),
    }


def is_scorable(prefix: str = "") -> Column:
    """Return whether a reading can be scored: it is RUNNING and has a finite temperature."""
    return in_state(RUNNING, f"{prefix}state") & is_finite(f"{prefix}temperature")


def labelled_examples(readings: DataFrame) -> DataFrame:
    """Return the scorable readings that have a next reading, labelled with ``next_is_error``."""
    pairs = (
        machine_timeline(readings, "state", "temperature", "alarm")
        .with_previous("state", *_INPUT_COLUMNS)
        .rows
    )
    return pairs.filter(is_scorable("previous_")).select(
        "machine_id",
        *[col(f"previous_{name}").alias(name) for name in _INPUT_COLUMNS],
        in_state(ERROR).alias("next_is_error"),
    )


def train(readings: DataFrame, cutoff: datetime) -> PipelineModel:
    """Fit a logistic regression to the examples whose outcome was known before ``cutoff``."""
    examples = labelled_examples(
        readings.filter(col("timestamp") < timestamp_or_now(cutoff))
    )
    return fit_classifier(examples, _features(), col("next_is_error"), classes=2)


def score(model: PipelineModel, readings: DataFrame) -> DataFrame:
    """Add ``risk`` to each reading. Scoring is stateless, so it also supports streaming DataFrames."""
    risk = clamp(col("chances")[1], _MIN_RISK, 1 - _MIN_RISK)
    return with_probabilities(model, readings, _features()).select(
        *readings.columns, risk.alias("risk")
    )
