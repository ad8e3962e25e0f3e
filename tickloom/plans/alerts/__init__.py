"""Batch and streaming evaluation of alert rules."""
