"""Generic distributed operators that keep partitions balanced under key skew."""
