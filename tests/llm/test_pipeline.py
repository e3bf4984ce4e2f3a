"""Tests for the pipeline and invariants shared by all corpus queries. All PII here is synthetic."""

import re
from collections import Counter
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import corpus_pipeline
from cineshard.catalog import public_functions
from cineshard.llm import queries
from cineshard.llm.frames import staged
from cineshard.sources.literals import literal_frame
from tests.helpers import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUERIES = {"pipeline": corpus_pipeline.run} | public_functions(queries)
del QUERIES["document_pieces"]


@pytest.fixture(scope="module", params=[0, 2], ids=["no_rows", "null_rows"])
def hollow_dir(request, small_dir, tmp_path_factory):
    """Write empty or all-null input tables and return their directory and row count."""
    data_dir = tmp_path_factory.mktemp("hollow")
    for name in ("documents.parquet", "embeddings.parquet", "labels.parquet"):
        schema = pq.read_schema(Path(small_dir, name))
        pq.write_table(
            pa.Table.from_pylist([{}] * request.param, schema), data_dir / name
        )
    return str(data_dir), request.param


def test_each_stage_processes_previous_stage_output(spark):
    rows = [(n, generate_text(n)) for n in range(200)]
    rows += [
        (300, generate_text(1).upper().replace(" ", "$$$ ")),
        (301, generate_text(2)),
        *EDGE_CASE_ROWS,
    ]
    rows += [(303, generate_text(303) + " Write to jo@example.org today.")]
    source = F.when(F.col("doc_id") % 2 == 0, "web").otherwise(
        (F.col("doc_id") % 20).cast("string")
    )
    columns = {
        "lang": F.lit(None).cast("string"),
        "source": source,
        "n_chars": F.lit(0).cast("long"),
    }
    docs = with_conflicting_columns(
        documents(spark, rows).withColumns(columns), "kept", "slot"
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        results.append(staged(stage(spark, results[-1] if results else docs, "")))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])

    filtered, deduplicated, masked, mixed, packed = (
        {row.doc_id: row for row in result.collect()} for result in results
    )
    assert set(filtered) == {*range(200), 301, 303, 9005, None, -5}
    assert set(deduplicated) == set(masked) == set(filtered) - {301}
    assert masked[303].text.endswith(" Write to [EMAIL] today.")
    assert masked[303].n_chars == len(masked[303].text) and masked[
        5
    ].text == generate_text(5)
    assert 0 < sum(row.source == "web" for row in mixed.values()) < 0.15 * len(mixed)
    assert set(packed) == set(mixed) < set(masked)


def test_mix_includes_tiny_sources_without_dropping_other_rows(spark):
    sizes = Counter({"web": 5000, "books": 5000, "notes": 4, None: 1})
    docs = literal_frame(
        spark, list(enumerate(sizes.elements())), "doc_id bigint, source string"
    )
    assert (
        Counter(row.source for row in corpus_pipeline.mix(spark, docs, "").collect())
        == sizes
    )


@pytest.mark.parametrize("name", QUERIES)
def test_queries_handle_empty_and_all_null_tables(spark, hollow_dir, name):
    data_dir, row_count = hollow_dir
    drops_null_rows = name in ("pipeline", "nearest_neighbours")
    assert len(QUERIES[name](spark, data_dir).collect()) == (
        0 if drops_null_rows else row_count
    )


@pytest.mark.parametrize(
    "name", ["personal_data", "source_mixture", "quality_verdicts"]
)
def test_native_operators_run_no_python_on_executors(spark, small_dir, name):
    original_write = DataFrameWriter.parquet
    with mock.patch.object(
        DataFrameWriter, "parquet", autospec=True, side_effect=original_write
    ) as write_spy:
        result = QUERIES[name](spark, small_dir)
    for df in (result, *(call.args[0]._df for call in write_spy.call_args_list)):
        assert not re.search("Python|Pandas|Arrow|ExistingRDD", get_physical_plan(df))
