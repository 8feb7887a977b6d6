"""Structured Streaming jobs and their restart-safe keyed sinks."""
