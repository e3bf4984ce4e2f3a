"""Loading, validating, partitioning and analysing movie ratings with Apache Spark."""

__version__ = "0.1.0"
