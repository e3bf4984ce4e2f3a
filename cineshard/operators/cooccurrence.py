"""Thresholded item co-occurrence counts, computed as a sparse matrix product without shuffling pairs.

Items are ordered by the number of groups they appear in, and each pair is assigned to its less frequent
item, so the most frequent items get very few pairs. Each entry is shuffled by item with a packed list
of the more frequent items in its group. Each task aggregates its lists and emits only qualifying pairs.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.operators.sizing import estimate_partitions

TILE_ROWS = 512


def compute_cooccurrences(entries: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return one ``(item, partner, common, products)`` row per pair with enough ``common`` groups.

    ``entries`` has one row per ``group`` and ``item``, with these additional columns:

    - ``weight``: an integer; ``products`` is the dot product of the two items' weights.
    - ``group_size``: an upper bound on the number of entries in the group.
    - ``item_size``: the item's frequency.
    - ``needed``: the minimum number of common groups for a pair assigned to this item.
    """
    num_partitions = estimate_partitions(entries)
    partner_lists = _build_partner_lists(entries, tile_rows, num_partitions)

    # Nested so that it is serialized by value and workers do not need to import it.
    def aggregate_partner_lists(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        key_cols = ["item", "partner", "needed"]
        sum_cols = ["common", "products"]

        def filter_by_min_support(pairs: pa.Table) -> list[pa.RecordBatch]:
            has_min_support = pc.greater_equal(pairs["common"], pairs["needed"])
            return pairs.filter(has_min_support).drop_columns("needed").to_batches()

        pending_totals = []
        for batch in batches:
            items = batch.select(["item", "needed", "weight", "other_tile"])
            items = items.take(pc.list_parent_indices(batch["partners"]))
            products = pc.multiply(
                items["weight"].cast("int64"), batch["weights"].flatten()
            )
            columns = [items["item"], batch["partners"].flatten(), items["needed"]]
            pairs = pa.table(
                [*columns, pa.repeat(1, len(items)), products], key_cols + sum_cols
            )
            pairs = pairs.filter(
                pc.equal(batch["tiles"].flatten(), items["other_tile"])
            )
            grouped = pa.concat_tables([*pending_totals, pairs]).group_by(
                key_cols, use_threads=False
            )
            totals = grouped.aggregate(
                [(name, "sum") for name in sum_cols]
            ).rename_columns(key_cols + sum_cols)
            is_last_item = pc.equal(totals["item"], batch["item"][-1])
            pending_totals = [totals.filter(is_last_item)]
            yield from filter_by_min_support(totals.filter(pc.invert(is_last_item)))
        for remaining_totals in pending_totals:
            yield from filter_by_min_support(remaining_totals)

    return (
        partner_lists.repartition(num_partitions, "item")
        .sortWithinPartitions("item")
        .mapInArrow(
            aggregate_partner_lists,
            "item bigint, partner bigint, common bigint, products bigint",
        )
    )


def _build_partner_lists(
    entries: DataFrame, tile_rows: int, num_partitions: int
) -> DataFrame:
    """Pair each entry with bounded-length lists of the more frequent items in its group.

    Large groups are hashed into tiles, and each pair of tiles forms a cell. Within a cell,
    an entry's partners are the items in ``other_tile``. A small group is a single cell.
    """
    num_tiles = F.ceil(F.col("group_size") / tile_rows).cast("int")
    cell_keys = ["group", "low_tile", "high_tile"]
    entry = F.struct(
        "item_size",
        F.col("item").cast("bigint").alias("item"),
        "needed",
        "weight",
        "tile",
        "other_tile",
    )
    array_fields = {
        "partners": "entries.item",
        "weights": "entries.weight",
        "tiles": "entries.tile",
    }
    num_following = F.size("partners") - F.col("index") - 1
    return (
        entries.withColumn("tile", F.pmod(F.hash("item"), num_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), num_tiles - 1)))
        .withColumn("low_tile", F.least("tile", "other_tile"))
        .withColumn("high_tile", F.greatest("tile", "other_tile"))
        .repartition(num_partitions, *cell_keys)
        .groupBy(*cell_keys)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(
            "entries",
            *(F.col(field).alias(name) for name, field in array_fields.items()),
        )
        .select(*array_fields, F.posexplode("entries").alias("index", "owner"))
        .filter(num_following > 0)
        .select(
            *(f"owner.{field}" for field in ("item", "needed", "weight", "other_tile")),
            *(
                F.slice(name, F.col("index") + 2, num_following).alias(name)
                for name in array_fields
            ),
        )
    )
