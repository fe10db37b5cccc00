"""Batch jobs composed from the operators: rebuilds, refreshes, merges, reports."""
