"""Indicators and alerts computed on the live topics."""
