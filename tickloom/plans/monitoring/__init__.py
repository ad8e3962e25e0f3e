"""Monitoring plans for the metric store, panels and dashboards."""
