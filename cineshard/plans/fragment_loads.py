"""Loads rating files into verified layouts, then applies inserts or exports lookup results.

``lines`` has ``line_id``, ``file_name`` and ``line``, as returned by ``read_ordered_lines``.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.fragments.audit import verify_layout
from cineshard.fragments.layout import (
    DEFAULT_FRAGMENTS,
    FRAGMENT,
    Layout,
    require_fragment_count,
)
from cineshard.fragments.lookups import (
    BASE_TABLE,
    RANGE_TABLE,
    REFUSED_TABLE,
    ROUND_ROBIN_TABLE,
    BothLayouts,
)
from cineshard.fragments.ranges import RangeLayout
from cineshard.fragments.round_robin import RoundRobinLayout
from cineshard.fragments.schemes import equal_width_scheme
from cineshard.functions.numbers import is_valid_rating
from cineshard.loading.ratings import load_lines, quarantine_table_name
from cineshard.plans.runs import create_run_batch
from cineshard.session import run_concurrently
from cineshard.sources.arrivals import with_load_order
from cineshard.sources.exports import export_text
from cineshard.sources.rating_files import (
    RATING_COLUMNS,
    bad_lines,
    parse_valid_ratings,
)
from cineshard.sources.scratch import saved, scratch_scope
from cineshard.sources.tables import Batch
from cineshard.sources.warehouse import Warehouse

RANGE_OUTPUT = "RangeQueryOut.txt"
POINT_OUTPUT = "PointQueryOut.txt"


def load_by_range(
    lines: DataFrame,
    inserts: DataFrame,
    output: Warehouse,
    fragments: int = DEFAULT_FRAGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Load the lines, range-partition by rating, verify the fragments, then apply ``inserts``.

    Out-of-range ratings stay in the base table only if loaded, and are rejected if inserted.
    Returns each fragment's bounds, ``loaded_rows``, ``inserted_rows`` and ``rating_sum``.
    """
    scheme, (load_batch, insert_batch) = equal_width_scheme(
        fragments
    ), _create_step_batches(run)
    quarantine = output.table(REFUSED_TABLE)
    if quarantine.exists() and not quarantine.holds(insert_batch):
        quarantine.drop()
    base = load_lines(lines, output, BASE_TABLE, batch=load_batch)
    layout = RangeLayout.build(base, output.table(RANGE_TABLE), scheme, load_batch)
    _verify_load_before_inserts(insert_batch, output, layout, fragments)
    layout.insert(inserts, insert_batch, output.table(BASE_TABLE), quarantine)
    return (
        layout.intervals()
        .join(_summarise_fragments(layout), FRAGMENT, "left")
        .fillna(0)
    )


def load_round_robin(
    lines: DataFrame,
    inserts: DataFrame,
    output: Warehouse,
    fragments: int = DEFAULT_FRAGMENTS,
    run: str | None = None,
) -> DataFrame:
    """Load the lines round-robin in read order, verify, then apply ``inserts`` in ``seq`` order.

    Returns each fragment's ``loaded_rows``, ``inserted_rows``, the ``rating_sum`` of its valid
    ratings, and whether it receives the next insert (``takes_next``).
    """
    require_fragment_count(fragments)
    (load_batch, insert_batch), table = _create_step_batches(run), output.table(
        ROUND_ROBIN_TABLE
    )

    def build_layout(ratings: DataFrame) -> None:
        RoundRobinLayout.build(
            ratings, table, ["line_id"], fragments, RATING_COLUMNS, load_batch
        )

    _load_in_order(
        lines, output, load_batch, build_layout, [ROUND_ROBIN_TABLE, BASE_TABLE]
    )
    layout = RoundRobinLayout(table)
    _verify_load_before_inserts(insert_batch, output, layout, fragments)
    new_ratings = inserts.select("seq", *RATING_COLUMNS)
    layout.insert(new_ratings, ["seq"], insert_batch, output.table(BASE_TABLE))
    return (
        layout.fragment_numbers()
        .join(_summarise_fragments(layout), FRAGMENT, "left")
        .fillna(0)
        .withColumn("takes_next", F.col(FRAGMENT) == layout.next_fragment)
    )


def load_and_export_lookups(
    lines: DataFrame,
    output: Warehouse,
    range_fragments: int = DEFAULT_FRAGMENTS,
    round_robin_fragments: int = DEFAULT_FRAGMENTS,
    between: tuple[float, float] = (1.5, 3.5),
    equal_to: float = 4.5,
    run: str | None = None,
) -> dict[str, str]:
    """Load the lines, build both layouts, drop the base table, then export range and point lookups.

    Returns a mapping from each export name to the directory containing its text files.
    """
    scheme = equal_width_scheme(range_fragments)
    batch = create_run_batch(run)
    require_fragment_count(round_robin_fragments)
    lookups = {RANGE_OUTPUT: between, POINT_OUTPUT: (equal_to, equal_to)}
    for bounds in lookups.values():
        scheme.require_interval(*bounds)

    def build_layouts(ratings: DataFrame) -> None:
        BothLayouts.build(
            ratings,
            output,
            scheme,
            ["line_id"],
            round_robin_fragments,
            RATING_COLUMNS,
            batch,
        )

    _load_in_order(
        lines, output, batch, build_layouts, [RANGE_TABLE, ROUND_ROBIN_TABLE]
    )
    output.table(BASE_TABLE).drop()
    layouts = BothLayouts.open(output)
    export_jobs = [
        partial(export_text, layouts.between(*bounds), output.path(name))
        for name, bounds in lookups.items()
    ]
    return dict(zip(lookups, run_concurrently(output.spark, export_jobs)))


def _create_step_batches(run: str | None) -> tuple[Batch, Batch]:
    load_batch = create_run_batch(run)
    return load_batch, Batch(load_batch.name, load_batch.number + 1)


def _load_in_order(
    lines: DataFrame,
    output: Warehouse,
    batch: Batch,
    build_layout: Callable[[DataFrame], None],
    required_tables: Sequence[str],
) -> None:
    """Parse once, then write the base table while ``build_layout`` runs in ``line_id`` order.

    Does nothing if all ``required_tables`` already contain the batch.
    """
    if all(output.table(name).holds(batch) for name in required_tables):
        return
    quarantine = output.table(quarantine_table_name(BASE_TABLE))
    base = output.table(BASE_TABLE)
    with scratch_scope(output.spark):
        parse = partial(saved, parse_valid_ratings(lines, "line_id"))
        write_quarantine = partial(quarantine.replace, bad_lines(lines), batch)
        ratings, _ = run_concurrently(output.spark, [parse, write_quarantine])
        write_base = partial(base.replace, with_load_order(ratings, "line_id"), batch)
        run_concurrently(output.spark, [write_base, partial(build_layout, ratings)])


def _verify_load_before_inserts(
    insert_batch: Batch, output: Warehouse, layout: Layout, fragments: int
) -> None:
    """Verify the load, unless an interrupted run already did so and started its inserts."""
    base = output.table(BASE_TABLE)
    if not (base.holds(insert_batch) or layout.table.holds(insert_batch)):
        verify_layout(base.read(), layout, fragments)


def _summarise_fragments(layout: Layout) -> DataFrame:
    """Return the loaded and inserted row counts and the rating sum of each non-empty fragment."""
    load_folders = layout.table.initial_folders()
    insert_folders = [
        name for name in layout.table.folders() if name not in load_folders
    ]
    return (
        layout.table.read(load_folders)
        .withColumn("loaded", F.lit(True))
        .union(layout.table.read(insert_folders).withColumn("loaded", F.lit(False)))
        .groupBy(FRAGMENT)
        .agg(
            F.count_if("loaded").alias("loaded_rows"),
            F.count_if(~F.col("loaded")).alias("inserted_rows"),
            F.sum(F.when(is_valid_rating(F.col("rating")), F.col("rating"))).alias(
                "rating_sum"
            ),
        )
    )
