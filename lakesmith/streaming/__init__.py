"""Structured Streaming jobs: the lake's batch jobs kept current as snapshots land."""
