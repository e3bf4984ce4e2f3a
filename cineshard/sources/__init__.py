"""Data sources and sinks: input datasets, rating files, stored tables and scratch space."""
