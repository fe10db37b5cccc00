"""Structured Streaming jobs that keep the current-state and metrics tables."""
