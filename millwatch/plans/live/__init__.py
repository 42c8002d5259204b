"""Streams that keep result tables up to date."""
