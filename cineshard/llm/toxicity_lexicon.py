"""Learns a language-independent lexicon of toxic words and prefixes from labelled texts."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cineshard.llm.arrays import Words, iter_batch_chunks, runs
from cineshard.llm.toxicity_features import (
    LEXICON_LEVELS,
    Lexicon,
    normalize_words,
    extract_terms,
)

# Smoothing pseudocount: each term is treated as appearing in this many extra texts of average toxicity.
_PRIOR_TEXTS = 3


@dataclass(frozen=True)
class TermCounts:
    """Document frequencies of the highest-weighted terms in toxic and harmless texts."""

    counts: Mapping[str, tuple[int, int]]
    toxic_share: float

    @classmethod
    def of(
        cls, examples: DataFrame, toxic_share: float, max_terms: int
    ) -> "TermCounts":
        """Count terms in ``(text, label)`` rows and keep the top ``max_terms`` by weight."""
        weight = _term_weight(F.col("toxic"), F.col("harmless"), toxic_share)
        top_terms = (
            examples.select("text", "label")
            .mapInArrow(_count_terms, "term string, toxic int, harmless int")
            .groupBy("term")
            .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
            # Also keep terms that reach the threshold with one harmless text left out; see ``lexicon``.
            .filter(
                _term_weight(F.col("toxic"), F.col("harmless") - 1, toxic_share)
                >= LEXICON_LEVELS[0]
            )
            .orderBy(weight.desc(), "term")
            .limit(max_terms)
        )
        return cls(
            {
                term: (toxic_count, harmless_count)
                for term, toxic_count, harmless_count in top_terms.collect()
            },
            toxic_share,
        )

    def lexicon(self, without_label: int | None = None) -> Lexicon:
        """Build the lexicon, optionally leaving one text with the given label out of the counts.

        Training features must use this leave-one-out lexicon. Otherwise a text's own label would
        leak into its features, and the trees would overfit to rare words.
        """
        exclude_toxic = without_label == 1
        exclude_harmless = without_label == 0
        return Lexicon.of(
            {
                term: _term_weight(
                    toxic_count - exclude_toxic,
                    max(harmless_count - exclude_harmless, 0),
                    self.toxic_share,
                )
                for term, (toxic_count, harmless_count) in self.counts.items()
            }
        )


def _term_weight(toxic_count, harmless_count, toxic_share: float):
    """Return a term's smoothed toxic share, rescaled so the base rate is 0 and fully toxic is 1."""
    smoothed_share = (toxic_count + _PRIOR_TEXTS * toxic_share) / (
        toxic_count + harmless_count + _PRIOR_TEXTS
    )
    return (smoothed_share - toxic_share) / (1 - toxic_share)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def deduplicate_pairs(
        text_ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pairs = np.sort((text_ids << 32 | codes).ravel())
        return np.divmod(pairs[runs(pairs)[0]], 1 << 32)

    for batch in iter_batch_chunks(batches, "text"):
        words = Words.of(batch["text"])
        text_ids, codes = deduplicate_pairs(words.owners, words.codes)
        term_arrays = extract_terms(normalize_words(words.distinct)[0])
        terms = pa.concat_arrays(term_arrays).dictionary_encode()
        term_codes_by_word = terms.indices.to_numpy().reshape(
            len(term_arrays), len(words.distinct)
        )
        text_ids, codes = deduplicate_pairs(text_ids, term_codes_by_word[:, codes])
        labels = batch["label"].to_numpy()[text_ids]
        toxic_counts, harmless_counts = (
            np.bincount(codes[labels == label], minlength=len(terms.dictionary)).astype(
                np.int32
            )
            for label in (1, 0)
        )
        yield pa.record_batch(
            {
                "term": terms.dictionary,
                "toxic": toxic_counts,
                "harmless": harmless_counts,
            }
        )
