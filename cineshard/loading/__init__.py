"""Loads rating files into tables and reconciles the files with the stored data."""
