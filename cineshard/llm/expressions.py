"""Column expression helpers for operators that use only Spark built-in functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def indices(count: Column) -> Column:
    """Return the array ``0, ..., count - 1``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(
        F.array().cast("array<int>")
    )


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the ``n + 1`` running aggregates of ``n`` integers, starting with the initial value 0.

    Appending to an array copies it, so the values are processed in blocks of about ``sqrt(n)``.
    """

    def scan_value(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    def scan_block(acc: Column, block: Column) -> Column:
        block_prefixes = F.aggregate(block, F.slice(acc, -1, 1), scan_value)
        return F.concat(acc, F.slice(block_prefixes, 2, F.size(block)))

    def scan_array(items: Column) -> Column:
        width = F.ceil(F.sqrt(F.size(items))).cast("int")
        blocks = F.transform(
            indices(width), lambda i: F.slice(items, i * width + 1, width)
        )
        return F.aggregate(blocks, F.array(F.lit(0)), scan_block)

    return let(values, scan_array)


def vote(accept: Column | None = None, reject: Column | None = None) -> Column:
    """Return -1 if ``reject`` is true, else 1 if ``accept`` is true, else 0 (abstain)."""
    accept, reject = (
        F.lit(False) if cond is None else cond for cond in (accept, reject)
    )
    return F.when(reject, -1).when(accept, 1).otherwise(0)


def logistic(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
