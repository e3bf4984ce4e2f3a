"""Filter documents by quality with weak supervision, using only built-in Spark functions.

Heuristic rules vote for or against a document, or abstain. Expectation-maximisation over all votes
in the corpus estimates each rule's accuracy, and documents are filtered on the posterior
probability of good quality. A single failed rule can therefore be outweighed by the others.

Text metrics are computed once per row. Only the vote pattern counts are shuffled.
"""

from collections.abc import Callable, Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.llm.expressions import indices, let, vote
from cineshard.llm.frames import AliasedTable, staged
from cineshard.llm.label_model import LabelModel

# Common function words in English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to in a is that it for was with as on be by at this are from or have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui dans pour pas par sur avec
    el y los las del se por con no una su para es al lo
    """.split())
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 5
_SPACE = r"\x20\x09-\x0D"
# An alphabetic word, with optional inner hyphens or apostrophes, quotes and one punctuation mark.
_PLAIN_WORD = rf"""(?<![^{_SPACE}])["“«(¿¡]?\p{{L}}[\p{{L}}\p{{M}}'’-]*+[.,;:!?]?["”»)]?(?![^{_SPACE}])"""
_LETTERLESS_WORD = rf"(?<![^{_SPACE}])[^{_SPACE}\p{{L}}]++(?![^{_SPACE}])"
_SENTENCE_END = rf"[.!?](?<=\p{{L}}.)(?![^{_SPACE}])"
# Separate from ``_SENTENCE_END`` because an alternation is several times slower than two searches.
_CJK_SENTENCE_END = r"[。-？](?<=[。！？])"


class QualityAssessment(NamedTuple):
    """The scored documents, and the fitted label model whose rule accuracies explain the scores."""

    documents: DataFrame
    model: LabelModel


def assess_quality(
    docs: DataFrame,
    threshold: float = 0.5,
    stop_words: Collection[str] = STOP_WORDS,
    keep_text: bool = True,
) -> QualityAssessment:
    """Add the ``COUNT_COLUMNS``, ``base_failed``, ``kept`` and ``quality`` columns to ``docs``.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line,
    and ``n_repeat_words`` the words covered by a 5-gram that occurs more than once.

    ``quality`` is the posterior probability. ``base_failed`` flags texts with fewer than ten words
    or more than 20% repeated words. Other rows are ``kept`` if ``quality >= threshold``.

    Null or empty text has no words and fails. Duplicate rows get the same score and each counts
    towards the fit. Empty input yields no rows and the prior accuracies. If ``keep_text`` is False,
    the text column is dropped, which avoids writing it to scratch space.
    """
    table = AliasedTable(docs)
    passthrough_cols = [
        name for name in table.columns if keep_text or name != table.alias_of("text")
    ]
    metrics = let(table.text(), lambda text: _compute_text_metrics(text, stop_words))
    metrics_df = staged(
        table.rows.select(*passthrough_cols, F.inline(F.array(metrics)))
    )

    rules = _rules()
    votes = F.array(*rules.values())
    pattern_counts = metrics_df.groupBy(votes).count().collect()
    model = LabelModel.fit(
        list(rules), {tuple(pattern): count for pattern, count in pattern_counts}
    )

    word_count = F.col("n_words")
    quality = model.posterior(votes)
    base_failed = (word_count < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * word_count
    )
    should_keep = ~base_failed & (quality >= threshold)
    scored_df = table.restore(
        metrics_df,
        COUNT_COLUMNS,
        base_failed=base_failed,
        kept=should_keep,
        quality=quality,
    )
    return QualityAssessment(scored_df, model)


def filter_by_quality(docs: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving the columns of ``docs``."""
    table = AliasedTable(docs)
    text_alias = table.alias_of("text")
    scored_df = assess_quality(
        table.rows.withColumnRenamed(text_alias, "text"), threshold
    ).documents
    return table.restore(scored_df.filter("kept").withColumnRenamed("text", text_alias))


def _rules() -> dict[str, Column]:
    """Return each rule's vote. Accepting requires evidence of prose, not just absence of a defect."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.try_divide(F.col(numerator), F.col(denominator))

    plain_ratio = ratio("n_plain_words", "n_words")
    stop_ratio = ratio("n_stop_words", "n_words")
    letter_ratio = ratio("n_letters", "word_chars")
    mean_word_length = ratio("word_chars", "n_words")
    sentence_ratio = ratio("n_sentence_ends", "n_words")
    is_long_enough = F.col("n_words") >= 30
    return {
        "plain_words": vote(accept=plain_ratio >= 0.8, reject=plain_ratio < 0.6),
        "letters": vote(accept=letter_ratio >= 0.9, reject=letter_ratio < 0.75),
        "stop_words": vote(
            accept=stop_ratio >= 0.1, reject=is_long_enough & (stop_ratio < 0.04)
        ),
        "sentences": vote(
            accept=sentence_ratio.between(0.03, 0.5),
            reject=is_long_enough & (sentence_ratio < 0.01),
        ),
        "symbols": vote(reject=ratio("n_symbols", "n_words") > 0.2),
        "letterless_words": vote(reject=ratio("n_letterless_words", "n_words") > 0.3),
        "capitals": vote(reject=ratio("n_capitals", "n_letters") > 0.5),
        "word_length": vote(reject=~mean_word_length.between(3, 10)),
        "duplicate_lines": vote(reject=ratio("n_dup_lines", "n_lines") > 0.3),
        "repetition": vote(reject=ratio("n_repeat_words", "n_words") > 0.15),
    }


def _compute_text_metrics(text: Column, stop_words: Collection[str]) -> Column:
    """Return a struct of all text metrics used by the quality rules."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_metrics(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_letters": F.length(F.regexp_replace(text, r"[^\p{L}\p{M}]+", "")),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_plain_words": count_matches(_PLAIN_WORD),
            "n_letterless_words": count_matches(_LETTERLESS_WORD),
            "n_stop_words": F.size(
                F.filter(words, lambda word: word.isin(sorted(stop_words)))
            ),
            "n_sentence_ends": count_matches(_SENTENCE_END)
            + count_matches(_CJK_SENTENCE_END),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.array_remove(F.split(text, f"[{_SPACE}]+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return let(F.struct(words.alias("words"), lines.alias("lines")), build_metrics)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Duplicates are found by sorting. The n-gram hashes are sorted first, which is much cheaper, and
    only n-grams that share a hash are then built as strings and compared.
    """

    def find_repeated_starts(candidate_starts: Column) -> Column:
        def build_ngram(start: Column) -> Column:
            ngram = F.concat_ws(" ", F.slice(words, start + 1, _WINDOW_WORDS))
            return F.struct(ngram.alias("window"), start.alias("start"))

        duplicates = _keep_duplicate_entries(
            F.transform(candidate_starts, build_ngram), lambda entry: entry["window"]
        )
        return F.sort_array(duplicates["start"])

    def count_covered_words(starts: Column) -> Column:
        ngram_size = F.lit(_WINDOW_WORDS)
        increments = F.transform(
            starts, lambda start, i: F.least(ngram_size, start - F.get(starts, i - 1))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, count: acc + count)

    def hash_ngram(start: Column) -> Column:
        return F.hash(
            *(F.get(words, start + offset) for offset in range(_WINDOW_WORDS))
        )

    hashes = F.transform(indices(F.size(words) - _WINDOW_WORDS + 1), hash_ngram)
    return let(
        find_repeated_starts(let(hashes, _duplicate_positions)), count_covered_words
    )


def _duplicate_positions(numbers: Column) -> Column:
    """Return the positions of duplicate 32-bit values. Sort keys hold the position in the low bits."""
    packed = F.transform(
        numbers, lambda number, i: F.shiftleft(number.cast("bigint"), 32) + i
    )
    duplicates = _keep_duplicate_entries(packed, lambda entry: F.shiftright(entry, 32))
    positions = F.transform(
        duplicates, lambda entry: entry.bitwiseAND(2**32 - 1).cast("int")
    )
    all_distinct = F.size(F.array_distinct(numbers)) == F.size(numbers)
    return F.when(all_distinct, F.array().cast("array<int>")).otherwise(positions)


def _keep_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` is not unique. ``key`` must be their leading sort key."""

    def select_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            prev_entry = F.get(sorted_entries, i - 1)
            next_entry = F.get(sorted_entries, i + 1)
            return (key(entry) == key(prev_entry)) | (key(entry) == key(next_entry))

        return F.filter(sorted_entries, is_duplicate)

    return let(F.sort_array(entries), select_duplicates)
