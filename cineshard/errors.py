"""Exceptions for data errors. Invalid arguments raise ``ValueError`` instead."""

from pyspark.sql import DataFrame


class DataError(Exception):
    """Base class for the exceptions in this module."""


class RejectedInputError(DataError):
    """A row failed validation in strict mode, so the job wrote nothing."""


class LayoutError(DataError):
    """A stored layout does not have the expected type, structure or contents."""


class TableExistsError(DataError):
    """The table to be created already exists."""


class TableNotFoundError(DataError):
    """The requested table was never written or has been dropped."""


class NotATableError(DataError):
    """The append target is a folder of plain files with no table manifest."""


def raise_on_violations(violations_df: DataFrame, message: str) -> None:
    """Raise ``RejectedInputError`` with an example row if ``violations_df`` is not empty."""
    example = violations_df.first()
    if example is not None:
        raise RejectedInputError(f"{message}, for example {example.asDict()}")
