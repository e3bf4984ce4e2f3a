"""Profiles key ranges, split points and skew before a sort, join or fragmentation."""
