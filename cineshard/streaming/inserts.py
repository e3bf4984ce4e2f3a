"""Streaming inserts into stored layouts. Each batch becomes visible to lookups atomically."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cineshard.fragments.layout import DEFAULT_FRAGMENTS
from cineshard.fragments.lookups import RANGE_TABLE, ROUND_ROBIN_TABLE
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import RangeScheme, equal_width_scheme
from cineshard.sources.literals import empty_frame
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse
from cineshard.streaming.batches import start_batches

RANGE_BASE_TABLE = "range_base"
QUARANTINE_TABLE = "range_refused"
ROUND_ROBIN_BASE_TABLE = "round_robin_base"


def start_range_inserts(
    stream_df: DataFrame,
    warehouse: Warehouse,
    scheme: RangeScheme | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the stream into the warehouse's range layout and its base table.

    Rows outside the stored bounds are quarantined. ``scheme`` applies only if the layout does not
    exist yet, and defaults to five equal-width ranges over the rating scale.
    """
    table = warehouse.table(RANGE_TABLE)
    if not table.exists():
        empty_df = empty_frame(warehouse.spark, stream_df.schema)
        RangeLayout.build(empty_df, table, scheme or equal_width_scheme())
    layout = RangeLayout(table)
    base_table = warehouse.table(RANGE_BASE_TABLE)
    quarantine_table = warehouse.table(QUARANTINE_TABLE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        layout.insert(batch_df, batch, base_table, quarantine_table)

    return start_batches(stream_df, warehouse, "range_inserts", process_batch, interval)


def start_round_robin_inserts(
    stream_df: DataFrame,
    warehouse: Warehouse,
    order: Sequence[str] = ("seq",),
    num_fragments: int = DEFAULT_FRAGMENTS,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the stream into the warehouse's round-robin layout and its base table.

    The next position is committed with each batch, so the round-robin order survives a restart.
    ``num_fragments`` applies only if the layout does not exist yet.
    """
    table = warehouse.table(ROUND_ROBIN_TABLE)
    if not table.exists():
        RoundRobinLayout.empty(stream_df.schema, table, num_fragments)
    layout = RoundRobinLayout(table)
    base_table = warehouse.table(ROUND_ROBIN_BASE_TABLE)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        layout.insert(batch_df, order, batch, base_table)

    return start_batches(
        stream_df, warehouse, "round_robin_inserts", process_batch, interval
    )
