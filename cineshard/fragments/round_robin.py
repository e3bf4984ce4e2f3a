"""Round-robin layouts: the row at position k is assigned to fragment k mod the fragment count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cineshard.fragments.layout import (
    DEFAULT_FRAGMENTS,
    FRAGMENT,
    Layout,
    require_fragment_count,
)
from cineshard.functions.columns import named, require_unused_names
from cineshard.integrity.cascade import exclude_deleted_rows
from cineshard.operators.ordering import POSITION, NumberedRows, add_row_numbers
from cineshard.session import run_concurrently
from cineshard.sources.arrivals import with_insert_order
from cineshard.sources.literals import empty_frame
from cineshard.sources.scratch import scratch_scope
from cineshard.sources.tables import Batch, Table

_OLD_POSITION = "_old_position"


def round_robin_fragment(position: Column, num_fragments: int) -> Column:
    """Return the fragment index for a row position."""
    return F.pmod(position, num_fragments).cast("int")


class RoundRobinLayout(Layout):
    """A table partitioned round-robin into fragments whose row counts differ by at most one."""

    kind = "round_robin"
    own_columns = (POSITION, FRAGMENT)
    default_label = "RoundRobinRatingsPart"

    @classmethod
    def build(
        cls,
        df: DataFrame,
        table: Table,
        order: Sequence[str],
        num_fragments: int = DEFAULT_FRAGMENTS,
        columns: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> "RoundRobinLayout":
        """Overwrite ``table`` with ``df``, partitioned round-robin in the given order.

        All columns are stored unless ``columns`` selects a subset.
        """
        require_fragment_count(num_fragments)
        require_unused_names(df.columns, cls.own_columns)
        if table.holds(batch):
            return cls(table)
        with scratch_scope(table.spark):
            numbered = add_row_numbers(df, order)
            return cls._store(
                numbered, table, num_fragments, columns or df.columns, batch
            )

    @classmethod
    def empty(
        cls, schema: StructType, table: Table, num_fragments: int = DEFAULT_FRAGMENTS
    ) -> "RoundRobinLayout":
        """Overwrite ``table`` with an empty layout."""
        require_fragment_count(num_fragments)
        require_unused_names(schema.names, cls.own_columns)
        empty_df = empty_frame(
            table.spark, StructType(list(schema)).add(POSITION, "long")
        )
        return cls._store(
            NumberedRows(empty_df, 0), table, num_fragments, schema.names, None
        )

    @classmethod
    def _store(
        cls,
        numbered: NumberedRows,
        table: Table,
        num_fragments: int,
        columns: Sequence[str],
        batch: Batch | None,
    ) -> "RoundRobinLayout":
        properties = {
            "layout": cls.kind,
            "fragments": num_fragments,
            "next_position": numbered.size,
        }
        table.replace(
            _assign_round_robin_fragments(numbered.rows, num_fragments, columns),
            batch,
            FRAGMENT,
            properties,
        )
        return cls(table)

    @property
    def next_position(self) -> int:
        return self._property("next_position")

    @property
    def next_fragment(self) -> int:
        """The fragment that will receive the next inserted row."""
        return self.next_position % self.fragments

    def describe(self) -> DataFrame:
        """Return one row with ``fragments``, the stored ``row_count`` and ``next_fragment``."""
        return self.read().agg(
            F.lit(self.fragments).alias("fragments"),
            F.count("*").alias("row_count"),
            F.lit(self.next_fragment).alias("next_fragment"),
        )

    def insert(
        self,
        df: DataFrame,
        order: Sequence[str],
        batch: Batch | None = None,
        base: Table | None = None,
    ) -> None:
        """Append ``df`` round-robin in the given order, starting at ``next_position``.

        Only the layout's columns are stored, including in the optional ``base`` table. Both tables
        record ``batch``, so a retry completes an interrupted insert without duplicating rows.
        """
        if base is not None:
            base.require_appendable()
        if self.table.holds(batch) and (base is None or base.holds(batch)):
            return
        offset = self.next_position
        with scratch_scope(self.table.spark):
            numbered_df, row_count = add_row_numbers(df, order, offset)
            partitioned_df = _assign_round_robin_fragments(
                numbered_df, self.fragments, self.columns
            )
            properties = {"next_position": offset + row_count}
            writes = [
                lambda: self.table.append(partitioned_df, batch, properties=properties)
            ]
            if base is not None:
                base_df = with_insert_order(
                    partitioned_df.drop(FRAGMENT), POSITION, base
                )
                writes.append(lambda: base.append(base_df, batch))
            run_concurrently(self.table.spark, writes)

    def refragment(self, num_fragments: int) -> None:
        """Repartition into ``num_fragments`` fragments, using stored positions to avoid a sort."""
        require_fragment_count(num_fragments)
        partitioned_df = _assign_round_robin_fragments(
            self.read(), num_fragments, self.columns
        )
        self.table.rewrite(
            partitioned_df,
            self.table.folders(),
            properties={"fragments": num_fragments},
        )

    def delete(self, requests_df: DataFrame) -> None:
        """Remove the rows of deleted users and movies, and rebalance the rest, preserving order."""
        columns = self.columns
        stored_df = (
            self.read().drop(FRAGMENT).withColumnRenamed(POSITION, _OLD_POSITION)
        )
        with scratch_scope(self.table.spark):
            remaining_df, row_count = add_row_numbers(
                exclude_deleted_rows(stored_df, requests_df), [_OLD_POSITION]
            )
            partitioned_df = _assign_round_robin_fragments(
                remaining_df, self.fragments, columns
            )
            self.table.rewrite(
                partitioned_df,
                self.table.folders(),
                properties={"next_position": row_count},
            )


def _assign_round_robin_fragments(
    numbered_df: DataFrame, num_fragments: int, columns: Sequence[str]
) -> DataFrame:
    fragment = round_robin_fragment(F.col(POSITION), num_fragments).alias(FRAGMENT)
    return numbered_df.select(POSITION, fragment, *map(named, columns))
