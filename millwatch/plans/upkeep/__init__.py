"""Maintenance jobs that rebuild, merge and clean the stored tables."""
