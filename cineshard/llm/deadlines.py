"""Earliest-deadline-first (EDF) scheduling of unit-length jobs, using only Spark built-in functions.

Jobs with the same release and deadline form a *batch*. Batches enter a priority queue in release
order and are served by earliest deadline. The queue length at any time depends only on the releases,
so the batches can be split into *intervals* (column ``stretch``) that are scheduled in parallel.

Each interval rebuilds its initial queue by replaying the earlier batches that are not yet due.
After each one, it truncates the queue to its minimum length between that batch and the interval.
The result matches a sequential pass over all jobs. The driver collects three values per interval.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cineshard.functions.numbers import number_array
from cineshard.llm.frames import compact_scratch_storage, staged
from cineshard.operators.ordering import POSITION, add_row_numbers
from cineshard.session import get_shuffle_partitions

# Exclusive upper bound on release and deadline slots.
MAX_DEADLINE = 2**62


def earliest_deadline_first(
    jobs: DataFrame, tiebreak_col: str, interval_size: int = 512
) -> DataFrame:
    """Assign each job a ``slot`` in ``[release, deadline)``, assuming a feasible schedule exists.

    Deadline ties are broken by ``release``, then by ``tiebreak_col``, both ascending.
    A slot is idle only if no job is waiting. ``interval_size`` does not affect the result.
    """
    with compact_scratch_storage(jobs.sparkSession):
        numbered_jobs, num_jobs = add_row_numbers(
            jobs, ["release", "deadline", tiebreak_col]
        )
    if not num_jobs:
        return numbered_jobs.withColumnRenamed(POSITION, "slot")
    batches = staged(
        numbered_jobs.groupBy("release", "deadline")
        .agg(F.min(POSITION).alias("first"), F.count("*").alias("size"))
        .withColumn(
            "stretch", F.call_function("div", "first", F.lit(interval_size)).cast("int")
        )
        .withColumn("excess", F.col("first") - F.col("release"))
    )
    num_partitions = min(
        get_shuffle_partitions(jobs.sparkSession), num_jobs // interval_size + 1
    )
    slots = (
        _replicate_to_intervals(batches)
        .repartition(num_partitions, "stretch")
        .groupBy("stretch")
        .agg(F.sort_array(F.collect_list("arrival")).alias("arrivals"))
        .select(F.inline(_runs(F.col("arrivals"))))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("size") - 1)))
        .select(F.col("first") + F.col("step"), F.col("slot") + F.col("step"))
        .toDF(POSITION, "slot")
    )
    return numbered_jobs.join(slots, POSITION).drop(POSITION)


def _replicate_to_intervals(batches: DataFrame) -> DataFrame:
    """Emit each batch for its own interval and every later one that starts before its deadline.

    ``excess`` is the number of earlier jobs minus the elapsed slots, and the queue length is the
    excess minus its running minimum. ``stay`` is the length the queue shrinks to after an arrival.
    ``drained`` is the slot at which the queue would be empty, or null for a replayed batch.
    """
    interval_stats = batches.groupBy("stretch").agg(
        F.min("release"), F.min_by("excess", "first"), F.min("excess")
    )
    start_slots, entry_excesses, minima = [], [], []
    for interval_id, start_slot, entry_excess, min_excess in sorted(
        interval_stats.collect()
    ):
        num_skipped = interval_id - len(start_slots)
        start_slots += [start_slot] * (num_skipped + 1)
        entry_excesses += [entry_excess] * (num_skipped + 1)
        minima += [entry_excess] * num_skipped + [min_excess]
    exit_excesses = [*entry_excesses[1:], -MAX_DEADLINE]

    origin, target = F.col("own"), F.col("stretch")
    forward_window = Window.partitionBy("own").orderBy("first")
    reverse_window = Window.partitionBy("own").orderBy(F.desc("first"))
    prefix_min = F.get(
        number_array(list(accumulate(minima, min, initial=MAX_DEADLINE))), origin
    )
    intervening_min = F.array_min(
        F.slice(
            number_array(list(map(min, minima, exit_excesses))),
            origin + 2,
            target - origin - 1,
        )
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        starts_before_deadline = F.get(number_array(start_slots), index + step) < F.col(
            "deadline"
        )
        return F.when(starts_before_deadline, index + step).otherwise(index)

    steps = [1 << bit for bit in reversed(range(len(start_slots).bit_length()))]
    min_after = F.when(target == origin, F.col("next")).otherwise(
        F.least("later_low", intervening_min)
    )
    arrival = F.struct(
        "first",
        "size",
        "deadline",
        F.greatest(min_after - F.col("lowest"), F.lit(0)).alias("stay"),
        F.when(
            target == origin, F.col("first") + F.col("size") - F.col("lowest")
        ).alias("drained"),
    )
    return (
        batches.withColumnRenamed("stretch", "own")
        .withColumn("lowest", F.least(F.min("excess").over(forward_window), prefix_min))
        .withColumn("next", F.lead("excess").over(forward_window))
        .withColumn(
            "next", F.coalesce("next", F.get(number_array(exit_excesses), origin))
        )
        .withColumn("later_low", F.min("next").over(reverse_window))
        .withColumn(
            "stretch",
            F.explode(
                F.sequence(
                    origin, F.aggregate(F.lit(steps), origin, binary_search_step)
                )
            ),
        )
        .select("stretch", arrival.alias("arrival"))
    )


def _runs(arrivals: Column) -> Column:
    """Schedule one interval as runs of ``size`` consecutive jobs from ``first``, starting at ``slot``.

    A queued batch has ``left`` remaining jobs, ending before job number ``end``. ``behind`` counts
    the queued jobs with lower priority.
    """

    def named_struct(**fields: Column) -> Column:
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def process_arrival(state: Column, arrival: Column) -> Column:
        def is_preempted(batch: Column) -> Column:
            return batch["deadline"] > arrival["deadline"]

        def update_behind_count(batch: Column) -> Column:
            increment = F.when(is_preempted(batch), 0).otherwise(arrival["size"])
            return batch.withField("behind", batch["behind"] + increment)

        def count_pending(batch: Column) -> Column:
            return F.least(
                batch["left"], F.greatest(arrival["stay"] - batch["behind"], F.lit(0))
            )

        def build_run(batch: Column) -> Column:
            return named_struct(
                first=batch["end"] - batch["left"],
                size=batch["left"] - count_pending(batch),
                slot=arrival["drained"] - batch["behind"] - batch["left"],
            )

        preempted = F.filter(state["queue"], is_preempted)
        new_batch = named_struct(
            deadline=arrival["deadline"],
            end=arrival["first"] + arrival["size"],
            left=arrival["size"],
            behind=F.aggregate(
                preempted, F.lit(0).cast("bigint"), lambda acc, b: acc + b["left"]
            ),
        )
        queue = F.concat(
            F.transform(state["queue"], update_behind_count), F.array(new_batch)
        )
        served = F.filter(
            queue,
            lambda b: arrival["drained"].isNotNull() & (count_pending(b) < b["left"]),
        )
        pending = F.filter(queue, lambda b: count_pending(b) > 0)
        return named_struct(
            queue=F.transform(pending, lambda b: b.withField("left", count_pending(b))),
            runs=F.concat(state["runs"], F.transform(served, build_run)),
        )

    def empty_array(*fields: str) -> Column:
        return F.array().cast(
            f"array<struct<{','.join(f'`{name}`:bigint' for name in fields)}>>"
        )

    initial_state = named_struct(
        queue=empty_array("deadline", "end", "left", "behind"),
        runs=empty_array("first", "size", "slot"),
    )
    return F.aggregate(
        arrivals, initial_state, process_arrival, lambda state: state["runs"]
    )
