"""Build, describe and modify range-partitioned layouts.

Rows are routed by comparison with constant bounds, so builds and inserts need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.errors import raise_on_violations
from cineshard.fragments.layout import FRAGMENT, Layout
from cineshard.fragments.schemes import RangeScheme, equal_width_scheme
from cineshard.functions.columns import named, require_unused_names
from cineshard.integrity.cascade import delete_from_table
from cineshard.operators.sizing import fits_broadcast
from cineshard.operators.skew import salted_join
from cineshard.session import run_concurrently
from cineshard.sources.literals import literal_frame
from cineshard.sources.scratch import saved
from cineshard.sources.tables import Batch, Table


class RangeLayout(Layout):
    """A table range-partitioned into fragments on one numeric column."""

    kind = "range"
    own_columns = (FRAGMENT,)
    default_label = "RangeRatingsPart"

    @classmethod
    def build(
        cls,
        df: DataFrame,
        table: Table,
        scheme: RangeScheme,
        batch: Batch | None = None,
    ) -> "RangeLayout":
        """Overwrite ``table`` with the fragments of ``df``, dropping rows outside the scheme."""
        table.replace(
            _assign_range_fragments(df, scheme), batch, FRAGMENT, _properties(scheme)
        )
        return cls(table)

    @property
    def scheme(self) -> RangeScheme:
        properties = self.table.properties()
        return RangeScheme(properties["column"], tuple(properties["bounds"]))

    def intervals(self) -> DataFrame:
        """Return ``(fragment, lower, upper)`` for every fragment."""
        bounds = [float(bound) for bound in self.scheme.bounds]
        rows = list(zip(range(len(bounds)), bounds, bounds[1:]))
        return literal_frame(
            self.table.spark, rows, f"{FRAGMENT} int, lower double, upper double"
        )

    def describe(self) -> DataFrame:
        """Return each fragment's interval and ``row_count`` (0 for an empty fragment)."""
        counts_df = self.read().groupBy(FRAGMENT).agg(F.count("*").alias("row_count"))
        return self.intervals().join(counts_df, FRAGMENT, "left").fillna(0, "row_count")

    def between(self, lower: float, upper: float) -> DataFrame:
        """Return the rows with a value in ``[lower, upper]``, labelled by fragment.

        Fragments that cannot contain a match are pruned. Reversed bounds and bounds outside the
        layout's domain raise ``ValueError``.
        """
        scheme = self.scheme
        candidates_df = self.read_labelled(scheme.fragments_between(lower, upper))
        return candidates_df.filter(named(scheme.column).between(lower, upper))

    def insert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        base: Table | None = None,
        quarantine: Table | None = None,
    ) -> None:
        """Append the rows of ``df`` to their fragments and, if given, to the ``base`` table.

        Rows not covered by the stored bounds are written to ``quarantine`` first. Without a
        quarantine table, they raise ``RejectedInputError`` and nothing is written. Only the
        layout's columns are stored, but quarantined rows keep all columns. Each table records
        ``batch``, so a retry completes an interrupted insert without duplicating rows.
        """
        if base is not None:
            base.require_appendable()
        scheme = self.scheme
        rejected_df = df.filter(~scheme.covers())
        if quarantine is None:
            raise_on_violations(
                rejected_df, f"rows have no {scheme.column} within the layout's bounds"
            )
        else:
            quarantine.append(rejected_df, batch)
        valid_df = df.filter(scheme.covers()).select(*map(named, self.columns))
        writes = [
            lambda: self.table.append(_assign_range_fragments(valid_df, scheme), batch)
        ]
        if base is not None:
            writes.append(lambda: base.append(valid_df, batch))
        run_concurrently(self.table.spark, writes)

    def refragment(self, num_fragments: int) -> None:
        """Atomically repartition the same domain into ``num_fragments`` equal-width intervals."""
        old_scheme = self.scheme
        new_scheme = equal_width_scheme(
            num_fragments,
            old_scheme.column,
            old_scheme.bounds[0],
            old_scheme.bounds[-1],
        )
        partitioned_df = _assign_range_fragments(self.reconstruct(), new_scheme)
        self.table.rewrite(
            partitioned_df, self.table.folders(), properties=_properties(new_scheme)
        )

    def upsert(
        self, changes_df: DataFrame, key_columns: Sequence[str], order: str
    ) -> None:
        """Upsert the latest change for each key, as determined by the greatest ``order`` value.

        Changes with a null key column or an out-of-bounds value are ignored. Folders containing
        updated rows are rewritten in the same atomic commit that adds the new rows.
        """
        scheme, key_columns = self.scheme, list(key_columns)
        value_columns = [name for name in self.columns if name not in key_columns]
        latest_df = saved(
            changes_df.filter(scheme.covers())
            .dropna(subset=key_columns)
            .groupBy(*key_columns)
            .agg(
                F.max_by(F.struct(*map(named, value_columns)), named(order)).alias(
                    "newest"
                )
            )
            .select(*key_columns, "newest.*")
        )
        # Assume changes too large to broadcast affect every folder; checking would need a shuffle.
        affected_folders = self.table.folders()
        if fits_broadcast(latest_df):
            affected_folders = self.table.folders_holding(
                lambda df: df.join(latest_df, key_columns, "left_semi")
            )
        unchanged_df = salted_join(
            self.table.read(affected_folders), latest_df, key_columns, "left_anti"
        )
        self.table.rewrite(
            unchanged_df.unionByName(_assign_range_fragments(latest_df, scheme)),
            affected_folders,
        )

    def delete(self, requests_df: DataFrame) -> None:
        """Remove the rows that reference a deleted user or movie."""
        delete_from_table(self.table, requests_df)


def _assign_range_fragments(df: DataFrame, scheme: RangeScheme) -> DataFrame:
    require_unused_names(df.columns, [FRAGMENT])
    return df.filter(scheme.covers()).select(scheme.route().alias(FRAGMENT), "*")


def _properties(scheme: RangeScheme) -> dict:
    return {
        "layout": RangeLayout.kind,
        "fragments": scheme.fragments,
        "column": scheme.column,
        "bounds": list(scheme.bounds),
    }
