"""Reading, validating and maintaining the history tables."""
