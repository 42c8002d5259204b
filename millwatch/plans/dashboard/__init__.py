"""The panels of the monitoring dashboard."""
