"""Estimates and fitted models."""
