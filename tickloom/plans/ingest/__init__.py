"""Ingestion from topics into tables."""
