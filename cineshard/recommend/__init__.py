"""Recommenders and movie similarity measures computed directly from ratings."""
