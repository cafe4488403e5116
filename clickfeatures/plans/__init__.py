"""Composed jobs: the feature table, reports, estimates and models."""
