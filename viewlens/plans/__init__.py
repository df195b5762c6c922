"""Whole jobs: read a folder of tables, return a result DataFrame."""
