"""Structured Streaming jobs that incrementally update lake and warehouse tables."""
