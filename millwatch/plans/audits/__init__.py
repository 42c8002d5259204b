"""Checks on the completeness and quality of messages and readings."""
