"""Extract regex matches with their offsets, and apply labeling functions to candidate PII spans."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineshard.llm import pii_patterns as patterns
from cineshard.llm.expressions import let, prefix_scan, vote

LABELERS = ("format", "checksum", "gazetteer", "cue", "assignment")
SPAN_FEATURES = ("long", "mostly_digits", "mixed_case", "opens_sentence")

_CONTEXT_CHARS = 32


def may_contain_pii(text: Column) -> Column:
    """Return whether the text could contain PII. This is much cheaper than locating the spans."""
    conditions = [
        *map(text.contains, patterns.PREFILTER_STRINGS),
        *map(text.rlike, patterns.PREFILTER_PATTERNS),
    ]
    return reduce(or_, conditions)


def locate_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as ``(value, start, end, before)`` structs.

    Offsets are in code points. ``before`` is the left context, truncated at the previous match.
    """

    def add_offsets(values: Column, gaps: Column) -> Column:
        segment_lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )

        def build_match(value: Column, end: Column, gap: Column) -> Column:
            return F.struct(
                value.alias("value"),
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                F.right(gap, F.lit(_CONTEXT_CHARS)).alias("before"),
            )

        return let(
            prefix_scan(segment_lengths, lambda acc, length: acc + length),
            lambda ends: F.transform(
                values, lambda value, i: build_match(value, ends[i + 1], gaps[i])
            ),
        )

    def locate_values(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, pattern))
        return let(gaps, lambda bound_gaps: add_offsets(values, bound_gaps))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_values)


def passes_check(kind: str, value: Column) -> Column:
    """Return whether ``value`` passes the validator for ``kind``, or True if there is none."""
    return _VALIDATORS[kind](value) if kind in _VALIDATORS else F.lit(True)


def candidates(text: Column) -> Column:
    """Return candidate spans as ``(start, end, kind, votes, traits)``; ``kind`` indexes ``KINDS``."""

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        left_context = match["before"]
        shape_matches = (
            value.rlike(f"^(?:{spec.shape})$") for spec in patterns.KINDS.values()
        )
        return let(
            F.coalesce(
                *(F.when(is_match, i) for i, is_match in enumerate(shape_matches))
            ),
            lambda kind: F.struct(
                match["start"].alias("start"),
                match["end"].alias("end"),
                kind.alias("kind"),
                _labeler_votes(kind, value, left_context).alias("votes"),
                _span_features(value, left_context).alias("traits"),
            ),
        )

    return F.transform(locate_matches(text, patterns.CANDIDATE), build_candidate)


def _labeler_votes(kind: Column, value: Column, left_context: Column) -> Column:
    def select_by_kind(checks: Mapping[str, Column]) -> Column:
        kind_names = list(patterns.KINDS)
        return F.coalesce(
            *(F.when(kind == kind_names.index(name), checks[name]) for name in checks)
        )

    def matches_spec(field: str, target: Column) -> Column:
        regexes = {name: getattr(spec, field) for name, spec in patterns.KINDS.items()}
        return select_by_kind(
            {
                name: target.rlike(pattern)
                for name, pattern in regexes.items()
                if pattern
            }
        )

    is_valid = select_by_kind(
        {name: validator(value) for name, validator in _VALIDATORS.items()}
    )
    votes = {
        "format": vote(
            matches_spec("strict", value), value.rlike(patterns.FALSE_POSITIVE_PATTERN)
        ),
        "checksum": F.coalesce(2 * is_valid.cast("int") - 1, F.lit(0)),
        "gazetteer": vote(
            matches_spec("known", value),
            select_by_kind({"name": value.rlike(patterns.PUBLIC_NAMES)}),
        ),
        "cue": vote(
            matches_spec("cues", left_context),
            left_context.rlike(patterns.NON_PII_CUES),
        ),
        "assignment": vote(
            select_by_kind({"secret": left_context.rlike(patterns.ASSIGNMENT)})
        ),
    }
    return F.array(*(votes[name] for name in LABELERS))


def _span_features(value: Column, left_context: Column) -> Column:
    """Return the binary span features that the classifier uses in addition to the votes."""
    features = {
        "long": F.length(value) >= 20,
        "mostly_digits": 2 * F.length(_digits(value)) > F.length(value),
        "mixed_case": value.rlike(r"\p{Lu}") & value.rlike(r"\p{Ll}"),
        "opens_sentence": left_context.rlike(r"(?:^|[.!?] |\n)\z"),
    }
    return F.array(*(features[name].cast("int") for name in SPAN_FEATURES))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_valid_octets(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return F.coalesce(octet.try_cast("int") <= 255, F.lit(False))

    return F.forall(F.split(value, r"\."), is_valid_octet)


def _passes_luhn(value: Column) -> Column:
    def to_luhn_term(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).try_cast("int")

    digits = _digits(value)
    terms = F.transform(F.split(F.reverse(digits), ""), to_luhn_term)
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(F.length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).try_cast("int")
        return (
            remainder * F.when(char_value < 10, 10).otherwise(100) + char_value
        ) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)$", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


_VALIDATORS = {
    "ip": _has_valid_octets,
    "card": _passes_luhn,
    "phone": lambda value: F.length(_digits(value)).between(10, 15),
    "iban": _passes_mod_97,
}
