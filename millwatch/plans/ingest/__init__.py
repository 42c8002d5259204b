"""Ingestion from the broker to the log, and from the log to typed readings."""
