"""Integrity jobs for the movie model: type casting, validation, cascading deletes and upserts.

Parquet enforces no constraints, so each check returns the rows that violate one.
"""
