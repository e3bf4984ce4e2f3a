"""Base class and helpers shared by range and round-robin layouts."""

from collections.abc import Iterable
from typing import Any, ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.errors import LayoutError
from cineshard.sources.tables import Table

FRAGMENT = "fragment"
FRAGMENT_NAME = "fragment_name"
DEFAULT_FRAGMENTS = 5


def require_fragment_count(num_fragments: int) -> None:
    """Raise unless ``fragments`` is a positive integer."""
    if (
        isinstance(num_fragments, bool)
        or not isinstance(num_fragments, int)
        or num_fragments < 1
    ):
        raise ValueError(
            f"the fragment count must be a positive integer, not {num_fragments!r}"
        )


class Layout:
    """A handle to a stored layout, usable without its base table."""

    kind: ClassVar[str]
    # Metadata columns that the layout stores in addition to the base table's columns.
    own_columns: ClassVar[tuple[str, ...]]
    # Lookups name each fragment with this prefix plus its number, unless ``label`` overrides it.
    default_label: ClassVar[str]

    def __init__(self, table: Table, label: str | None = None):
        if table.properties().get("layout") != self.kind:
            raise LayoutError(f"{table.path} holds no {self.kind} layout")
        self.table = table
        self.label = self.default_label if label is None else label

    @property
    def fragments(self) -> int:
        return self._property("fragments")

    @property
    def columns(self) -> list[str]:
        """The columns of the base table."""
        return [
            name for name in self.table.schema().names if name not in self.own_columns
        ]

    def read(self, fragments: Iterable[int] | None = None) -> DataFrame:
        """Read all or selected fragments, including the ``fragment`` column."""
        return (
            self.table.read()
            if fragments is None
            else self.table.read_partitions(fragments)
        )

    def read_labelled(self, fragments: Iterable[int] | None = None) -> DataFrame:
        """Like ``read``, but return ``fragment_name`` followed by the base table's columns."""
        fragment_name = F.concat(F.lit(self.label), F.col(FRAGMENT).cast("string"))
        return (
            self.read(fragments)
            .select(fragment_name.alias(FRAGMENT_NAME), "*")
            .drop(*self.own_columns)
        )

    def reconstruct(self) -> DataFrame:
        """Reconstruct the table from its fragments, preserving duplicate rows."""
        return self.read().drop(*self.own_columns)

    def fragment_numbers(self) -> DataFrame:
        """Return one row per fragment number, including empty fragments."""
        numbers_df = self.table.spark.range(self.fragments, numPartitions=1)
        return numbers_df.select(F.col("id").cast("int").alias(FRAGMENT))

    def _property(self, name: str) -> Any:
        return self.table.properties()[name]
