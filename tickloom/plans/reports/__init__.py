"""Standard reports over the history tables."""
