"""Batch jobs that store their results: reports, maintenance, dashboards and models."""
