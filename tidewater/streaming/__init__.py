"""Structured Streaming: sources, stateful aggregates, per-record state and upsert sinks."""
