"""Mix sources to target weights with Pfair scheduling (Baruah et al., 1996), using Spark built-ins.

Each source is shuffled and split into blocks, and the mixture has one block per slot. Block ``j`` of
a source with weight ``w`` is released at slot ``floor(j / w)`` and due before ``ceil((j + 1) / w)``.
Each slot is assigned to the released block with the earliest deadline. No deadline is ever missed,
so after any ``t`` slots each source's block count differs from ``w * t`` by less than one.

Releases and deadlines are computed per block from exact integer weights, which are never rounded.
The cost scales with the number of blocks, regardless of how small a source's share is.
"""

import math
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cineshard.llm.deadlines import MAX_DEADLINE, earliest_deadline_first
from cineshard.llm.frames import AliasedTable, compact_scratch_storage, staged
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.operators.sizing import estimate_partitions_for_rows
from cineshard.sources.literals import literal_frame

# Catch-all key in a weight mapping. It covers all unlisted sources, including null.
OTHER_SOURCES = None
# A weights DataFrame has a nullable ``source`` column and an integer ``weight`` column.
Weights = Mapping[str | None, float] | DataFrame

_DECIMAL_PRECISION = 38
_INTEGER_DECIMAL_TYPE = f"decimal({_DECIMAL_PRECISION},0)"
# Blocks are generated in chunks of this size to spread a large source across partitions.
_BLOCKS_PER_CHUNK = 256


def mix_sources(
    docs: DataFrame, weights: Weights, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each row a position in a mixture that interleaves the ``source`` values by weight.

    Adds the source's normalised ``weight``, the row's ``block`` within its source, the block's
    ``release``, ``deadline`` and ``slot``, and the row's ``position`` in training order.
    ``in_mixture`` is true until the first slot whose source is exhausted. Later rows are also
    returned: they keep their relative proportions, with gaps in the slots.

    A source's last block may be partial. Empty sources are excluded when normalising weights. Rows
    whose source has no weight are not in the mixture and get nulls. Rows are shuffled by ``doc_id``,
    and positions are unique even for null or duplicate ids. Text content is ignored, and empty
    input gives an empty result. Sources of any size are distributed across all partitions.
    """
    if block_rows < 1:
        raise ValueError("blocks need at least one row")
    table = AliasedTable(docs)
    weights_df = _build_weight_table(docs.sparkSession, weights)
    source = table["source"].cast("string")
    if isinstance(weights, Mapping):
        source = F.when(
            source.isin([name for name in weights if name is not OTHER_SOURCES]), source
        )
    keyed = table.rows.withColumns(
        {"lane": source, "draw": F.xxhash64(F.lit(seed), table["doc_id"])}
    )
    with compact_scratch_storage(docs.sparkSession):
        ranked, num_rows = add_row_numbers(
            keyed, ["lane", "draw", table.alias_of("doc_id")]
        )
    sources = ranked.groupBy("lane").agg(
        F.min(POSITION).alias("start"), F.count("*").alias("size")
    )

    num_partitions = estimate_partitions_for_rows(docs.sparkSession, num_rows)
    blocks = _build_blocks(
        staged(_with_integer_weights(sources, weights_df)), block_rows, num_partitions
    )
    blocks = staged(
        earliest_deadline_first(staged(blocks), "start").repartition(
            num_partitions, "slot"
        )
    )
    first_exhausted_slot = (
        blocks.filter(F.col("size") == 0).agg(F.min("slot")).first()[0]
    )
    placements = (
        blocks.filter(F.col("size") > 0)
        .withColumn("offset", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .withColumn(POSITION, F.col("start") + F.col("offset"))
    )
    return table.restore(
        ranked.join(placements, POSITION, "left"),
        ["weight", "block", "release", "deadline", "slot"],
        position=F.col("slot") * block_rows + F.col("offset"),
        in_mixture=F.coalesce(
            F.col("slot") < F.lit(first_exhausted_slot), F.lit(False)
        ),
    )


def build_mixture(
    docs: DataFrame,
    weights: Weights,
    block_rows: int = 4,
    seed: int = 0,
    max_slots: int = MAX_DEADLINE,
) -> DataFrame:
    """Return the rows that ``mix_sources`` marks ``in_mixture``, in order, with the input columns.

    If ``max_slots`` is given, the mixture is limited to that many blocks.
    """
    table = AliasedTable(docs)
    key_cols = {name: table[name] for name in ("doc_id", "source")}
    mixed = mix_sources(table.rows.withColumns(key_cols), weights, block_rows, seed)
    return table.restore(
        mixed.filter("in_mixture").filter(F.col("slot") < max_slots).orderBy("position")
    )


def build_downsampled_mixture(
    docs: DataFrame, block_rows: int = 4, seed: int = 0
) -> DataFrame:
    """Build a mixture with exactly the per-source block counts from ``downsampling_weights``."""
    weights = downsampling_weights(docs, block_rows)
    return build_mixture(
        docs, weights, block_rows, seed, weights.agg(F.sum("weight")).first()[0] or 0
    )


def capped_weights(docs: DataFrame, max_share: float = 0.05) -> DataFrame:
    """Weight each source by its row count, capped at ``max_share`` of all rows.

    This downsamples dominant sources, and the others are exhausted at the same time. Returns one
    ``(source, weight)`` row per source, including null, with no limit on the number of sources.
    """
    max_rows = math.ceil(max_share * docs.count())
    return _count_by_source(docs).select(
        "source", F.least("count", F.lit(max_rows)).alias("weight")
    )


def downsampling_weights(
    docs: DataFrame, block_rows: int = 4, min_cap_share: float = 0.05
) -> DataFrame:
    """Return weights that downsample only the dominant sources, by capping their row counts.

    The cap is the maximum of the mean source size, ``min_cap_share`` of all rows, and the
    row-weighted median source size excluding the largest source. The last two prevent tiny
    sources from lowering the cap.

    Weights are block counts, so all sources under the cap are exhausted together and lose no rows.
    """
    counts = _count_by_source(docs)
    histogram = sorted(
        counts.groupBy(F.col("count").alias("size")).count().collect()
    ) or [(0, 1)]
    cumulative_rows = list(accumulate(size * freq for size, freq in histogram))
    total_rows = cumulative_rows[-1]
    max_size = histogram[-1][0]
    median_size = histogram[bisect_left(cumulative_rows, (total_rows - max_size) / 2)][
        0
    ]
    cap = max(
        total_rows / sum(freq for _, freq in histogram),
        min_cap_share * total_rows,
        median_size,
    )
    return counts.select(
        "source", F.ceil(F.least("count", F.lit(cap)) / block_rows).alias("weight")
    )


def to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Return the smallest integers in the same ratio as ``weights``. Positive weights stay positive.

    Floats such as ``0.3`` or ``1 / 3`` are read as their intended fractions if the ratio is simpler.
    """

    def to_lowest_terms(ratios: Sequence[Fraction]) -> list[int]:
        scale = math.lcm(*(ratio.denominator for ratio in ratios))
        numerators = [int(ratio * scale) for ratio in ratios]
        divisor = math.gcd(*numerators) or 1
        return [numerator // divisor for numerator in numerators]

    def simplify_fraction(exact: Fraction) -> Fraction:
        approximations = (
            exact.limit_denominator(10**digits) for digits in range(_DECIMAL_PRECISION)
        )
        return next((ratio for ratio in approximations if float(ratio) == exact), exact)

    ratios = list(map(Fraction, weights))
    return min(
        to_lowest_terms(ratios),
        to_lowest_terms(list(map(simplify_fraction, ratios))),
        key=sum,
    )


def _count_by_source(docs: DataFrame) -> DataFrame:
    table = AliasedTable(docs)
    return staged(
        table.rows.groupBy(table["source"].cast("string").alias("source")).count()
    )


def _build_weight_table(spark: SparkSession, weights: Weights) -> DataFrame:
    """Return integer weights as ``(source, part)`` rows, summing duplicate entries for a source."""
    if isinstance(weights, Mapping):
        if not all(0 <= weight < math.inf for weight in weights.values()):
            raise ValueError("weights must be finite and not negative")
        rows = list(zip(weights, map(str, to_integer_weights(list(weights.values())))))
        if any(
            len(digits) > _DECIMAL_PRECISION - len(str(len(rows))) for _, digits in rows
        ):
            raise ValueError("the weights are too far apart to be scheduled exactly")
        weights = literal_frame(spark, rows, "source string, weight string")
    else:
        is_integral = isinstance(
            weights.select("weight").schema[0].dataType, IntegralType
        )
        if (
            not is_integral
            or not weights.filter("weight IS NULL OR weight < 0").isEmpty()
        ):
            raise ValueError(
                "a table of weights must hold whole numbers that are not negative"
            )
    by_source = weights.groupBy(F.col("source").cast("string").alias("source"))
    return by_source.agg(
        F.sum(F.col("weight").cast(_INTEGER_DECIMAL_TYPE)).alias("part")
    )


def _with_integer_weights(sources: DataFrame, weights_df: DataFrame) -> DataFrame:
    """Join each source to its integer weight (``part``), keeping only positive weights."""
    weighted = sources.join(weights_df, F.col("lane").eqNullSafe(F.col("source")))
    return weighted.filter(F.col("part") > 0).select("start", "size", "part")


def _build_blocks(
    sources: DataFrame, block_rows: int, num_partitions: int
) -> DataFrame:
    """Build each source's blocks with releases and deadlines, plus an empty end-of-source sentinel."""
    weight = F.col("part")
    block = F.col("block")
    chunk_start = F.col("portion")
    num_blocks = _integer_divide(F.col("size") + block_rows - 1, F.lit(block_rows))
    stats = sources.agg(
        F.sum(weight),
        F.max(num_blocks + 2),
        F.max((num_blocks + 1) / weight.cast("double")),
    )
    total, max_blocks, max_periods = (value or 0 for value in stats.first())
    if (
        int(total) * max_blocks >= 10**_DECIMAL_PRECISION
        or int(total) * max_periods * block_rows >= MAX_DEADLINE
    ):
        raise ValueError("the weights are too far apart to be scheduled exactly")

    period = F.lit(str(total)).cast(_INTEGER_DECIMAL_TYPE)
    offset = block * block_rows
    chunk_end = F.least(chunk_start + _BLOCKS_PER_CHUNK - 1, num_blocks)
    return (
        sources.withColumn(
            "portion",
            F.explode(F.sequence(F.lit(0), num_blocks, F.lit(_BLOCKS_PER_CHUNK))),
        )
        .repartition(num_partitions, "start", "portion")
        .withColumn("block", F.explode(F.sequence(chunk_start, chunk_end)))
        .select(
            (F.col("start") + F.least(offset, F.col("size") - 1)).alias("start"),
            F.greatest(
                F.least(F.col("size") - offset, F.lit(block_rows)), F.lit(0)
            ).alias("size"),
            F.try_divide(weight.cast("double"), period.cast("double")).alias("weight"),
            block,
            _integer_divide(block * period, weight).alias("release"),
            _integer_divide((block + 1) * period + weight - 1, weight).alias(
                "deadline"
            ),
        )
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)
