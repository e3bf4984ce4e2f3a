import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cineshard.llm.deadlines import earliest_deadline_first
from cineshard.llm.mixing import (
    OTHER_SOURCES,
    capped_weights,
    mix_sources,
    build_mixture,
    to_integer_weights,
)
from cineshard.sources.literals import literal_frame
from tests.llm.corpus import assert_columns_preserved, with_conflicting_columns


def make_source_docs(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return literal_frame(
        spark, list(enumerate(sources)), "doc_id bigint, source string"
    )


def assert_within_one_block(slot_sources, shares):
    block_counts = Counter()
    for elapsed, source in enumerate(slot_sources, start=1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - share * elapsed) < 1
            for name, share in shares.items()
        )


def schedule_sequentially(jobs):
    """Assign slots to ``(deadline, release, ...)`` jobs by earliest-deadline-first scheduling."""
    pending, slots, slot = sorted(jobs), {}, min(job[1] for job in jobs)
    while pending:
        job = next((job for job in pending if job[1] <= slot), None)
        if job:
            pending.remove(job)
            slots[job] = slot
        slot += 1
    return slots


def schedule_with_spark(spark, jobs, jobs_per_segment):
    jobs_df = literal_frame(spark, jobs, "deadline bigint, release bigint, lane bigint")
    rows = earliest_deadline_first(jobs_df, "lane", jobs_per_segment).collect()
    assert len(rows) == len(jobs)
    return {(row.deadline, row.release, row.lane): row.slot for row in rows}


def make_period_jobs(weights, start=0):
    return [
        (
            start - (-(block + 1) * sum(weights) // weight),
            start + block * sum(weights) // weight,
            lane,
        )
        for lane, weight in enumerate(weights)
        for block in range(weight)
    ]


def test_schedule_stays_within_one_block_for_any_weights(spark):
    cases, jobs = [], []

    @settings(deadline=None)
    @given(st.lists(st.integers(0, 25), min_size=1, max_size=7).filter(any))
    def append_period(weights):
        cases.append((len(jobs), weights))
        jobs.extend(make_period_jobs(weights, len(jobs)))

    append_period()
    lane_by_slot = {
        slot: job[2] for job, slot in schedule_with_spark(spark, jobs, 16).items()
    }
    for start, weights in cases:
        shares = {
            lane: Fraction(weight, sum(weights)) for lane, weight in enumerate(weights)
        }
        assert_within_one_block(
            [lane_by_slot[start + slot] for slot in range(sum(weights))], shares
        )


@pytest.mark.parametrize("stretch_jobs", [1, 37])
def test_segmented_schedule_matches_sequential_schedule(spark, stretch_jobs):
    weights = [400, 171, 90, 33, 33, 33, 7, 5, 3, 2, *[1] * 60]
    jobs_with_gaps = [
        job for job in make_period_jobs(weights, sum(weights)) if job[2] not in (1, 4)
    ]
    jobs = make_period_jobs(weights) + jobs_with_gaps
    assert schedule_with_spark(spark, jobs, stretch_jobs) == schedule_sequentially(jobs)


def test_single_row_source_keeps_exact_share_of_large_corpus(spark):
    sizes = {"rare": 1, "books": 30_001, "web": 90_001}
    source = (
        F.when(F.col("id") == 0, "rare")
        .when(F.col("id") <= 30_001, "books")
        .otherwise("web")
    )
    docs = spark.range(120_003).select(
        F.col("id").alias("doc_id"), source.alias("source")
    )
    rows = mix_sources(docs, sizes).collect()
    shares = {name: Fraction(size, 120_003) for name, size in sizes.items()}
    assert {row.source: row.weight for row in rows} == {
        n: float(s) for n, s in shares.items()
    }
    assert len({row.position for row in rows} - {None}) == len(rows) == 120_003
    for name, block, slot in {(row.source, row.block, row.slot) for row in rows}:
        assert (
            math.floor(block / shares[name])
            <= slot
            < math.ceil((block + 1) / shares[name])
        )
    source_by_slot = {row.slot: row.source for row in rows if row.in_mixture}
    assert len(source_by_slot) >= 30_000
    assert_within_one_block(
        [source_by_slot[slot] for slot in range(len(source_by_slot))], shares
    )


def test_assigns_positions_to_source_with_tiny_weight(spark):
    docs = make_source_docs(spark, {"web": 20, "rare": 9})
    rows = mix_sources(docs, {"web": 2**0.5, "rare": 1e-12}).collect()
    assert len({row.position for row in rows} - {None}) == 29
    assert all(row.release <= row.slot < row.deadline for row in rows)


def test_integer_weights_preserve_ratios():
    assert to_integer_weights([0.5, 0.3, 0.2, 0]) == [5, 3, 2, 0]
    assert to_integer_weights([1 / 3, 2 / 3]) == [1, 2]
    assert to_integer_weights([0, 0]) == [0, 0]
    assert to_integer_weights([15_000_000, 100, 1]) == [15_000_000, 100, 1]
    weights = to_integer_weights([2**0.5, 3**0.5, 1])
    assert [weight / weights[2] for weight in weights] == [2**0.5, 3**0.5, 1]


def test_mixture_follows_weights_until_a_source_is_exhausted(spark):
    docs = make_source_docs(spark, {"web": 400, "books": 60, "code": 90})
    weights = {"web": 0.5, "books": 0.3, "code": 0.2, "absent": 0.4}
    rows = sorted(mix_sources(docs, weights, 3).collect(), key=lambda row: row.position)
    assert sorted(row.doc_id for row in rows) == list(range(550))
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mixed = [row for row in rows if row.in_mixture]
    assert [row.position for row in mixed] == list(range(len(mixed)))
    assert sum(row.source == "books" for row in mixed) == 60
    shares = {"web": Fraction(1, 2), "books": Fraction(3, 10), "code": Fraction(1, 5)}
    assert_within_one_block([row.source for row in mixed[::3]], shares)
    assert build_mixture(docs, weights, 3).collect() == [row[:2] for row in mixed]


def test_handles_null_duplicate_and_unweighted_rows(spark):
    rows = [(1, "a")] * 9 + [
        (None, "a"),
        (2, None),
        (None, None),
        (3, "unnamed"),
        (4, "muted"),
    ]
    docs = with_conflicting_columns(
        literal_frame(spark, rows, "doc_id bigint, source string"), "position"
    )
    actual = mix_sources(
        docs, {"a": 3, "muted": 0, OTHER_SOURCES: 1}, block_rows=1
    ).collect()
    assert Counter(row[:2] for row in actual) == Counter(rows)
    assert [row.source for row in actual if row.position is None] == ["muted"]
    assert len({row.position for row in actual}) == len(rows)
    assert {row.weight for row in actual if row.source in (None, "unnamed")} == {0.25}
    assert_columns_preserved(actual)
    assert not any(row.in_mixture for row in mix_sources(docs, {}).collect())


def test_caps_only_dominant_source_weights(spark):
    docs = make_source_docs(
        spark, {"huge": 70, "mid": 15, "small": 8, "tiny": 4, None: 3}
    )
    weights = dict(capped_weights(docs, 0.2).collect())
    assert weights == {"huge": 20, "mid": 15, "small": 8, "tiny": 4, None: 3}


def test_schedules_many_sources_separately_and_caps_null_source(spark):
    sizes = {f"site{n}": 1 + n % 7 for n in range(1400)}
    docs = make_source_docs(spark, sizes | {None: 2400})
    rows = mix_sources(docs, capped_weights(docs)).collect()
    shares = {name: size / 6000 for name, size in (sizes | {None: 400}).items()}
    assert {row.source: row.weight for row in rows} == shares
    assert len({(row.slot, row.source) for row in rows}) == len(
        {row.slot for row in rows}
    )
    assert len(rows) == 8000 and all(
        row.release <= row.slot < row.deadline for row in rows
    )
