"""Data sources and sinks: source tables, stored tables, saved models and delimited files."""
