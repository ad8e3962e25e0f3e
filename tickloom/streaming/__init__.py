"""Structured Streaming jobs; each resumes from its checkpoint and tolerates a replayed batch."""
