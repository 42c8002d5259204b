"""Factory machine telemetry on Spark: from raw messages to metrics, alerts, reports and models."""

__version__ = "0.1.0"
