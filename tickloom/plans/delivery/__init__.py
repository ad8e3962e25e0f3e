"""Health monitoring for the producer, broker and streaming jobs."""
