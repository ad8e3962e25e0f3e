"""Indicators, signals and models computed from the history tables."""
