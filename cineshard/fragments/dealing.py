"""Round-robin partitioning of a stored table, in the order its rows were loaded and inserted."""

from pyspark.sql import functions as F

from cineshard.errors import LayoutError
from cineshard.fragments.audit import audit
from cineshard.fragments.layout import DEFAULT_FRAGMENTS
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.sources.scratch import scratch_scope
from cineshard.sources.tables import ARRIVAL_ORDER
from cineshard.sources.warehouse import Warehouse


def layout_table_name(table_name: str) -> str:
    """Return the name of the table that stores the round-robin fragments of ``table_name``."""
    return f"{table_name}_round_robin"


def partition_table_round_robin(
    warehouse: Warehouse, table_name: str, num_fragments: int = DEFAULT_FRAGMENTS
) -> RoundRobinLayout:
    """Rebuild the round-robin layout of a stored table, and audit it against that table.

    The table is the only input, so this can run in any process at any time after loading. Raises
    ``LayoutError`` if the table has no stored ingestion order, or if the layout fails its audit.
    """
    base_df = warehouse.table(table_name).read(hidden=True)
    if ARRIVAL_ORDER not in base_df.columns:
        raise LayoutError(
            f"{warehouse.path(table_name)} was stored without the order of its rows"
        )
    target = warehouse.table(layout_table_name(table_name))
    columns = warehouse[table_name].columns
    layout = RoundRobinLayout.build(
        base_df, target, [ARRIVAL_ORDER], num_fragments, columns
    )
    with scratch_scope(warehouse.spark):
        audit_failures = (
            audit(base_df, layout, num_fragments, [ARRIVAL_ORDER])
            .filter(~F.col("sound"))
            .collect()
        )
    if audit_failures:
        raise LayoutError(f"{target.path} differs from its table: {audit_failures}")
    return layout
