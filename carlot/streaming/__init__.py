"""Structured Streaming jobs with checkpointed progress and idempotent sinks."""
