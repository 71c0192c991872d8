"""Structured Streaming sources, windowed aggregates and sinks."""
