import zlib
from collections import Counter
from math import comb

import numpy as np
import pyarrow.parquet as pq
import pytest

from cineshard.llm.queries import shuffled_shards
from cineshard.llm.sharding import (
    hypergeometric,
    sample_transfer_counts,
    shuffle_into_shards,
    write_shards,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    documents,
    with_conflicting_columns,
)


def assert_exact_shards(rows, num_shards):
    sizes = [
        len(rows) // num_shards + (shard < len(rows) % num_shards)
        for shard in range(num_shards)
    ]
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected_slots


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(1)
    group_sizes = np.array([3, 2, 4])
    trials = 8000
    observed = Counter(
        tuple(hypergeometric(rng, group_sizes, 4)) for _ in range(trials)
    )
    for (a, b, c), count in observed.items():
        expected = trials * comb(3, a) * comb(2, b) * comb(4, c) / comb(9, 4)
        assert abs(count - expected) < 4.5 * expected**0.5


@pytest.mark.parametrize("scale", [1, 10**11])
def test_separately_sampled_transfer_counts_have_exact_row_and_column_sums(scale):
    senders = np.array([7, 0, 30, 1, 12]) * scale
    receivers = np.array([17, 17, 16, 0]) * scale
    matrix = np.array(
        [
            sample_transfer_counts(senders, receivers, sender, seed=3)
            for sender in range(5)
        ]
    )
    assert matrix.min() >= 0
    assert (matrix.sum(axis=1) == senders).all() and (
        matrix.sum(axis=0) == receivers
    ).all()


def test_large_shards_are_split_across_partitions_and_well_shuffled(spark):
    df = spark.range(0, 40_001, 1, 5).selectExpr(
        "id", "sha2(string(id), 256) AS filler"
    )
    sharded_df = shuffle_into_shards(df, 2).drop("filler")
    assert sharded_df.rdd.getNumPartitions() > 2
    actual = sharded_df.collect()
    assert_exact_shards(actual, 2)
    order = np.array(
        [row.id for row in sorted(actual, key=lambda row: (row.shard, row.slot))]
    )
    assert abs(np.corrcoef(order, np.arange(len(order)))[0, 1]) < 0.02
    assert abs(np.corrcoef(order[1:], order[:-1])[0, 1]) < 0.02


def test_written_files_preserve_seeded_order(spark, tmp_path):
    df = spark.range(0, 100, 1, 3)
    write_shards(df, str(tmp_path / "shards"), 3, seed=7)
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    written = [
        value for file in files for value in pq.read_table(file)["id"].to_pylist()
    ]
    for seed in (7, 8):
        ordered = shuffle_into_shards(df, 3, seed).orderBy("shard", "slot").collect()
        assert (written == [row.id for row in ordered]) == (seed == 7)


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    actual = shuffle_into_shards(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "SLOT"), 20
    ).collect()
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(EDGE_CASE_ROWS)
    assert_exact_shards(actual, 20)
    assert_columns_preserved(actual)


def test_query_returns_size_and_checksum_for_every_document(spark, small_dir):
    texts = dict(
        spark.read.parquet(f"{small_dir}/documents.parquet")["doc_id", "text"].collect()
    )
    actual = shuffled_shards(spark, small_dir).collect()
    assert_exact_shards(actual, 24)
    assert {row.doc_id: (row.size, row.text_crc32) for row in actual} == {
        doc_id: (len(text.encode()) + 8, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    }
