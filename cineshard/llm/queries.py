"""Queries that run each corpus operator on a full dataset table with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cineshard.llm.mixing import capped_weights, mix_sources
from cineshard.llm.neighbours import GraphIndex
from cineshard.llm.packing import pack_pieces
from cineshard.llm.pii import find_personal_data
from cineshard.llm.pii_patterns import BASE_PATTERNS
from cineshard.llm.quality import assess_quality
from cineshard.llm.sentence_dedup import remove_repeated_spans
from cineshard.llm.sharding import shuffle_into_shards
from cineshard.llm.simhash import near_duplicate_groups
from cineshard.llm.suffix_dedup import remove_repeated_substrings
from cineshard.llm.tokens import token_pieces
from cineshard.llm.toxicity import ToxicityModel
from cineshard.sources.datasets import Dataset

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
# This tokenizer drops whitespace, so text can be encoded word by word.
TOKENIZER_FILE = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3

_ID_BYTES = 8


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after a uniform shuffle, with its size and checksum.

    ``law`` is the shard balancing criterion, here row count. ``grown_shard`` is null because a
    uniform shuffle does not preserve row assignments when a shard is added.
    """
    sharded_df = shuffle_into_shards(_read_documents(spark, data_dir), SHARDS)
    text_bytes = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    return sharded_df.select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + _ID_BYTES).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts by kind, base span hash and serialised PII spans."""

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    def count_base_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    base_spans = F.filter("spans", lambda span: span["base"])
    return find_personal_data(_read_documents(spark, data_dir), keep_text=False).select(
        "doc_id",
        *(count_base_spans(kind).alias(f"n_{kind}") for kind in BASE_PATTERNS),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one with an id divisible by 100."""
    embeddings = Dataset(spark, data_dir)["embeddings"]
    return GraphIndex.build(embeddings).search(
        embeddings.filter(F.col("vec_id") % 100 == 0), 10
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a fair interleaving that downsamples dominant sources."""
    docs = Dataset(spark, data_dir)["documents"].select("doc_id", "source")
    return mix_sources(docs, capped_weights(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, ``kept`` flag and quality probability."""
    return assess_quality(_read_documents(spark, data_dir), keep_text=False).documents


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id among its near-duplicates."""
    groups_df = near_duplicate_groups(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's token id checksum and its position in a packed sequence."""
    chunks_df = document_pieces(_read_documents(spark, data_dir), tokenizer_dir)
    checksums_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids")).drop(
        "token_ids"
    )
    return pack_pieces(checksums_df, SEQUENCE_TOKENS)


def without_repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after sentence span deduplication, and what was removed."""
    return remove_repeated_spans(_read_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability. A quarter are ``held_out`` from training."""
    docs = _read_documents(spark, data_dir)
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = ToxicityModel.fit(
        docs, Dataset(spark, data_dir)["labels"].filter(~held_out)
    )
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def without_repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication counts and a hash of the remaining bytes.

    A substring is removed if it repeats at least 50 bytes of an earlier document.
    """
    return remove_repeated_substrings(_read_documents(spark, data_dir)).select(
        "doc_id",
        (F.length("kept") + F.col("n_removed")).alias("n_bytes"),
        "n_removed",
        F.size("removed").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Run ``token_pieces`` with the production tokenizer, read from ``$TOKENIZER_DIR`` by default."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return token_pieces(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT, by_word=True
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Dataset(spark, data_dir)["documents"].select("doc_id", "text")
