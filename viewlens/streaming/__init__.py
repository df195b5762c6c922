"""Incremental refresh of stored tables and continuously maintained aggregates."""
