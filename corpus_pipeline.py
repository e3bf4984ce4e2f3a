"""Pipeline that turns raw documents into packed training sequences.

Each of the ``STAGES`` takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output.
All but the last return the columns of ``documents``. The first stage drops null and empty texts,
the second drops duplicate rows, and every stage accepts an empty table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.llm.frames import AliasedTable, staged
from cineshard.llm.mixing import build_downsampled_mixture
from cineshard.llm.packing import pack_pieces
from cineshard.llm.pii import mask_personal_data
from cineshard.llm.quality import filter_by_quality
from cineshard.llm.queries import SEQUENCE_TOKENS, document_pieces
from cineshard.llm.simhash import drop_near_duplicates
from cineshard.sources.datasets import Dataset


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including all null and empty texts."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. A null text stays null."""
    masked = AliasedTable(mask_personal_data(docs))
    return masked.restore(masked.rows, n_chars=F.length(masked["text"]).cast("bigint"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave the sources and downsample the dominant ones. Null counts as its own source."""
    return build_downsampled_mixture(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token IDs, sequence and offset in that sequence."""
    return pack_pieces(document_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", mask),
    ("mix_sources", mix),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written as Parquet and read back."""
    docs = Dataset(spark, sf_dir)["documents"]
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
