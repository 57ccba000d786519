"""Structured Streaming drivers: the ingest job, triggers, restartable checkpoints and
stateful aggregations."""
