"""Structured Streaming jobs that keep the tables of a warehouse up to date."""
