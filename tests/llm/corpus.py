"""Small synthetic corpora for the tests."""

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Row = tuple[int | None, str | None]

SYLLABLES = "ka lo mi ren sa tu vel or an ish pe dro".split()
STOP_WORDS = "the of and to in a is that".split()
# Names that collide with the operators' temporary columns or need escaping.
CONFLICTING_COLUMNS = (
    "id",
    "text_hash",
    "rank",
    "draw",
    "row",
    "lane",
    "features",
    "carried_0",
    "a.b`c",
)


def generate_word(rng: random.Random) -> str:
    if rng.random() < 0.3:
        return rng.choice(STOP_WORDS)
    return "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))


def generate_text(seed: int, sentences: int = 12) -> str:
    """Generate sentences of synthetic words, giving a distinct text for each seed."""
    rng = random.Random(seed)
    lines = (
        " ".join(generate_word(rng) for _ in range(rng.randint(5, 14)))
        for _ in range(sentences)
    )
    return " ".join(f"{line.capitalize()}." for line in lines)


def make_near_duplicate(text: str, seed: int, edits: int = 1) -> str:
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = generate_word(rng) + "x"
    return " ".join(words)


EDGE_CASE_ROWS: list[Row] = [
    (9000, None),
    (9001, ""),
    (9002, " \t\n\x0b\x0c\r "),
    (9003, "Word"),
    (9004, "ÄÖ 😀 é x \x00 ﻿中文。 A\x1cB " * 6),
    (9005, generate_text(9005)),
    (9005, generate_text(9005)),
    (9005, generate_text(9006)),
    (None, generate_text(9005)),
    (None, generate_text(9007)),
    (None, None),
    (-5, generate_text(9008, sentences=2500)),
    (2**40, "a" * 3000),
    (2**40 + 1, "a" * 70),
]


def documents(spark: SparkSession, rows: Sequence[Row]) -> DataFrame:
    ids, texts = ([row[index] for row in rows] for index in (0, 1))
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add columns with conflicting names, each holding its own name as a literal."""
    return df.select(
        "*",
        *(F.lit(name).alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_columns_preserved(rows: Sequence) -> None:
    """Assert that the default columns added by ``with_conflicting_columns`` are unchanged."""
    assert rows and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )


def ranked(doc_id: int | None) -> float:
    return float("inf") if doc_id is None else doc_id
