"""Readers and writers: tables, JSON-lines files, broker messages, state snapshots."""
