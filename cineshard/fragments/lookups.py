"""Range and point lookups that report the source fragment of each match in both layouts."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.fragments.layout import FRAGMENT_NAME, Layout, require_fragment_count
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import RangeScheme
from cineshard.functions.columns import named
from cineshard.operators.running import with_running_totals
from cineshard.session import run_concurrently
from cineshard.sources.tables import Batch, Table
from cineshard.sources.warehouse import Warehouse

RANGE_TABLE = "range_fragments"
ROUND_ROBIN_TABLE = "round_robin_fragments"
BASE_TABLE = "base_ratings"
REFUSED_TABLE = "refused_inserts"


def open_layout(table: Table) -> RangeLayout | RoundRobinLayout:
    """Open ``table`` as a range or round-robin layout, based on its table properties."""
    is_range = table.properties().get("layout") == RangeLayout.kind
    return RangeLayout(table) if is_range else RoundRobinLayout(table)


@dataclass(frozen=True)
class BothLayouts:
    """The range and round-robin layouts of one table. Lookups return each match once per layout."""

    by_range: RangeLayout
    round_robin: RoundRobinLayout

    @classmethod
    def build(
        cls,
        df: DataFrame,
        output: Warehouse,
        scheme: RangeScheme,
        order: Sequence[str],
        round_robin_fragments: int,
        columns: Sequence[str] | None = None,
        batch: Batch | None = None,
    ) -> "BothLayouts":
        """Write all or selected columns of ``df`` to both layouts."""
        require_fragment_count(round_robin_fragments)
        projected_df = df.select(*map(named, columns or df.columns))
        range_table = output.table(RANGE_TABLE)
        round_robin_table = output.table(ROUND_ROBIN_TABLE)
        build_jobs = [
            lambda: RangeLayout.build(projected_df, range_table, scheme, batch),
            lambda: RoundRobinLayout.build(
                df, round_robin_table, order, round_robin_fragments, columns, batch
            ),
        ]
        return cls(*run_concurrently(output.spark, build_jobs))

    @classmethod
    def open(cls, warehouse: Warehouse) -> "BothLayouts":
        return cls(
            RangeLayout(warehouse.table(RANGE_TABLE)),
            RoundRobinLayout(warehouse.table(ROUND_ROBIN_TABLE)),
        )

    def __iter__(self) -> Iterator[Layout]:
        return iter((self.by_range, self.round_robin))

    def between(self, lower: float, upper: float) -> DataFrame:
        """Return labelled rows with a value in ``[lower, upper]``, which must lie in the domain.

        The range layout uses partition pruning. Round robin cannot, and uses predicate pushdown.
        """
        in_range = named(self.by_range.scheme.column).between(lower, upper)
        round_robin_df = self.round_robin.read_labelled().filter(in_range)
        return self.by_range.between(lower, upper).unionByName(round_robin_df)

    def equal_to(self, value: float) -> DataFrame:
        """Return the rows matching ``value``, scanning one range fragment and all round-robin ones."""
        return self.between(value, value)

    def count_matches(self, lookups_df: DataFrame) -> DataFrame:
        """Return the ``match_count`` per distinct ``(lo, hi)`` and fragment, omitting zero counts.

        A lookup's count is the number of rows up to ``hi`` minus the number below ``lo``. All
        lookup endpoints are sorted together with each fragment's values, so both numbers come from
        a running total. The cost therefore grows with rows plus lookups, not with their product.
        """
        labelled_df = self.by_range.read_labelled().unionByName(
            self.round_robin.read_labelled()
        )
        column = self.by_range.scheme.column
        value_counts_df = labelled_df.groupBy(
            FRAGMENT_NAME, named(column).alias("value")
        ).agg(F.count("*").alias("rows"), F.lit(0).alias("side"))
        fragment_names = [
            f"{layout.label}{i}" for layout in self for i in range(layout.fragments)
        ]
        fragment_lookups_df = (
            lookups_df.select("lo", "hi")
            .filter((F.col("lo") <= F.col("hi")) & ~F.isnan("hi"))
            .distinct()
            .withColumn(FRAGMENT_NAME, F.explode(F.lit(fragment_names)))
        )
        endpoints_df = fragment_lookups_df.withColumn(
            "side", F.explode(F.lit([-1, 1]))
        ).withColumn(
            "value", F.when(F.col("side") < 0, F.col("lo")).otherwise(F.col("hi"))
        )
        combined_df = value_counts_df.unionByName(
            endpoints_df, allowMissingColumns=True
        )
        return (
            with_running_totals(combined_df, FRAGMENT_NAME, ["value", "side"], ["rows"])
            .filter(F.col("side") != 0)
            .groupBy("lo", "hi", FRAGMENT_NAME)
            .agg(F.sum(F.col("side") * F.col("rows_before")).alias("match_count"))
            .filter(F.col("match_count") > 0)
        )

    def delete(self, requests: DataFrame) -> None:
        """Apply delete requests to both layouts. Retrying completes an interrupted delete."""
        run_concurrently(
            requests.sparkSession,
            [
                lambda: self.by_range.delete(requests),
                lambda: self.round_robin.delete(requests),
            ],
        )
