"""Detect and mask PII with weak supervision, using only built-in Spark functions.

Email addresses, IP addresses, card numbers and international phone numbers that pass validation
are *base* spans and are always reported. The rest is learned without labels (Ratner et al., 2017):

1. Permissive regexes extract candidate spans, such as names, addresses, accounts and secrets.
2. Format, checksum, gazetteer and context labelers vote on each candidate, or abstain.
3. Expectation-maximisation over all candidates in the corpus estimates each labeler's accuracy.
4. A logistic span classifier is trained on the resulting soft labels and scores each candidate.

Candidates have only a few discrete features, so training needs just one count per feature
combination: at most 12 x 3^5 x 2^4 counts. No text is shuffled.
"""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cineshard.llm.expressions import let, logistic, prefix_scan
from cineshard.llm.frames import AliasedTable, staged
from cineshard.llm.label_model import LabelModel, logit
from cineshard.llm.pii_labelers import (
    LABELERS,
    SPAN_FEATURES,
    candidates,
    may_contain_pii,
    locate_matches,
    passes_check,
)
from cineshard.llm.pii_patterns import BASE_PATTERNS, KINDS

# Soft label for a candidate on which every labeler abstains.
_NO_EVIDENCE_PROBABILITY = 0.25
# Strength of the L2 regularisation towards the label model, as a pseudo-count of candidates.
_RIDGE_PENALTY = 5.0
_MOST_STEPS, _TOLERANCE = 500, 1e-6


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression over a candidate's kind, votes and features, plus the label model."""

    labelers: LabelModel
    kind_weights: Sequence[float]
    vote_weights: Sequence[float]
    trait_weights: Sequence[float]

    @classmethod
    def fit(
        cls, docs: DataFrame, candidates_col: Column | None = None
    ) -> "SpanClassifier":
        """Fit on all candidates in ``docs``, falling back to the labeler priors if there are none.

        Pass precomputed ``candidates`` as ``candidates_col`` to avoid scanning the text again.
        """
        if candidates_col is None:
            table = AliasedTable(docs)
            docs = table.rows
            candidates_col = _search_with_prefilter(table, candidates)
        spans_df = docs.select(F.inline_outer(candidates_col))
        groups = (
            spans_df.groupBy("kind", "votes", "traits")
            .agg(F.count("*").alias("n"))
            .collect()
        )
        groups = sorted(group for group in groups if group.kind is not None)

        pattern_counts = Counter()
        for group in groups:
            pattern_counts[tuple(group.votes)] += group.n
        label_model = LabelModel.fit(LABELERS, pattern_counts, positive_share=0.5)

        prior = (
            [logit(_NO_EVIDENCE_PROBABILITY)] * len(KINDS)
            + label_model.weights()
            + [0.0] * len(SPAN_FEATURES)
        )
        weights = _logistic_regression(
            [
                [*(g.kind == kind for kind in range(len(KINDS))), *g.votes, *g.traits]
                for g in groups
            ],
            [
                (
                    label_model.probability(g.votes)
                    if any(g.votes)
                    else _NO_EVIDENCE_PROBABILITY
                )
                for g in groups
            ],
            [group.n for group in groups],
            prior,
        )
        kinds_end = len(KINDS)
        votes_end = len(KINDS) + len(LABELERS)
        return cls(
            label_model,
            weights[:kinds_end],
            weights[kinds_end:votes_end],
            weights[votes_end:],
        )

    def probability(self, candidate: Column) -> Column:
        """Return the probability that a candidate is PII."""
        terms = [
            *(
                candidate["votes"][i] * weight
                for i, weight in enumerate(self.vote_weights)
            ),
            *(
                candidate["traits"][i] * weight
                for i, weight in enumerate(self.trait_weights)
            ),
        ]
        return logistic(
            sum(terms, F.get(F.lit(list(self.kind_weights)), candidate["kind"]))
        )


def find_personal_data(
    docs: DataFrame,
    classifier: SpanClassifier | None = None,
    threshold: float = 0.5,
    keep_text: bool = True,
) -> DataFrame:
    """Add a ``spans`` column: an array of ``(kind, start, end, base, probability)`` structs.

    Offsets are in code points and ``end`` is exclusive. Spans are sorted by start, then by kind in
    ``KINDS`` order, and may overlap. They include all base spans and all candidates scoring above
    ``threshold``, except candidates of a base kind that are contained in a base span. If no
    classifier is given, one is fitted on ``docs``.

    Null or empty text yields no spans. Rows are processed independently, so ids may be null or
    duplicated, and empty input produces an empty result.

    If ``keep_text`` is False, the ``text`` column is dropped. The matches are then small enough to
    materialise, so fitting and scoring share a single scan of the text.
    """
    table = AliasedTable(docs)
    matches_df = table.rows.withColumn(
        "matches", _search_with_prefilter(table, _find_matches)
    )
    if not keep_text:
        matches_df = matches_df.drop(table.alias_of("text"))
    if classifier is None and keep_text:
        classifier = SpanClassifier.fit(docs)
    elif classifier is None:
        matches_df = staged(matches_df)
        classifier = SpanClassifier.fit(matches_df, F.col("matches.candidates"))

    def select_spans_or_empty(matches: Column) -> Column:
        return F.when(matches.isNull(), F.array()).otherwise(
            _select_spans(matches, classifier, threshold)
        )

    spans = let(F.col("matches"), select_spans_or_empty)
    # A generator is evaluated only once, even if downstream filters and projections reuse its result.
    return table.restore(
        matches_df.withColumn("spans", F.explode(F.array(spans))), ["spans"]
    )


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None, threshold: float = 0.5
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, e.g. ``[EMAIL]``.

    Overlapping spans share one placeholder. Null text and text without spans are left unchanged.
    """
    table, classifier = AliasedTable(docs), classifier or SpanClassifier.fit(docs)

    def mask_text(text: Column) -> Column:
        spans = let(
            _find_matches(text),
            lambda matches: _select_spans(matches, classifier, threshold),
        )
        return let(
            spans,
            lambda detected: F.when(F.size(detected) > 0, _mask_spans(text, detected)),
        )

    return table.restore(
        table.rows,
        text=F.coalesce(_search_with_prefilter(table, mask_text), table["text"]),
    )


def _search_with_prefilter(
    table: AliasedTable, search_fn: Callable[[Column], Column]
) -> Column:
    """Apply ``search_fn`` to text that passes the PII prefilter, and return null otherwise."""
    return let(
        table.text(), lambda text: F.when(may_contain_pii(text), search_fn(text))
    )


def _span_struct(
    match: Column, kind: Column, probability: Column, is_base: bool = False
) -> Column:
    fields = {
        "start": match["start"],
        "kind": kind,
        "end": match["end"],
        "p": probability,
    }
    fields["base"] = F.lit(is_base)
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _find_matches(text: Column) -> Column:
    """Return a struct of the ``base`` spans and ``candidates`` needed for span selection."""

    def find_base_spans(kind: str) -> Column:
        # Skip the regex when a character required by every match is absent, as it usually is.
        required_char = {"email": "@", "phone": "+"}.get(kind, "")
        matches = locate_matches(
            F.when(text.contains(required_char), text).otherwise(""),
            BASE_PATTERNS[kind],
        )
        valid_matches = F.filter(
            matches, lambda match: passes_check(kind, match["value"])
        )
        kind_index = F.lit(list(KINDS).index(kind))
        return F.transform(
            valid_matches,
            lambda match: _span_struct(match, kind_index, F.lit(1.0), True),
        )

    base_spans = F.concat(*map(find_base_spans, BASE_PATTERNS))
    return F.struct(base_spans.alias("base"), candidates(text).alias("candidates"))


def _select_spans(
    matches: Column, classifier: SpanClassifier, threshold: float
) -> Column:
    def to_output_struct(span: Column) -> Column:
        return F.struct(
            F.lit(list(KINDS))[span["kind"]].alias("kind"),
            span["start"].alias("start"),
            span["end"].alias("end"),
            span["base"].alias("base"),
            span["p"].alias("probability"),
        )

    scored = F.transform(
        matches["candidates"],
        lambda c: _span_struct(c, c["kind"], classifier.probability(c)),
    )
    accepted = F.filter(scored, lambda s: s["p"] > threshold)
    spans = _drop_covered_candidates(F.concat(matches["base"], accepted))
    return F.transform(F.sort_array(spans), to_output_struct)


def _drop_covered_candidates(spans: Column) -> Column:
    """Drop base-kind candidates contained in a base span, in a single pass ordered by start."""

    def add_sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"), (~span["base"]).alias("late"), span.alias("s")
        )

    def drop_covered(sorted_spans: Column) -> Column:
        def should_keep(span: Column, max_end: Column) -> Column:
            return (
                span["base"]
                | (span["kind"] >= len(BASE_PATTERNS))
                | (span["end"] > max_end)
            )

        base_ends = F.transform(
            sorted_spans, lambda span: F.when(span["base"], span["end"]).otherwise(0)
        )
        return let(
            prefix_scan(base_ends, lambda acc, end: F.greatest(acc, end)),
            lambda max_ends: F.filter(
                sorted_spans, lambda span, i: should_keep(span, max_ends[i])
            ),
        )

    return let(F.sort_array(F.transform(spans, add_sort_key))["s"], drop_covered)


def _mask_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Fixed-width UTF-32 avoids rescanning the text per slice."""

    def build_masked_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_order_mark = F.lit(b"\x00\x00\xfe\xff")
            byte_slice = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(byte_order_mark, byte_slice), "UTF-32")

        def mask_segment(span: Column, i: Column) -> Column:
            mask = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), mask),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, mask_segment), ""), suffix)

    max_ends = prefix_scan(spans["end"], lambda acc, end: F.greatest(acc, end))
    return let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: build_masked_text(utf32, ends)),
    )


def _logistic_regression(
    features: Sequence[Sequence[float]],
    targets: Sequence[float],
    counts: Sequence[int],
    prior: Sequence[float],
) -> list[float]:
    """Minimise count-weighted cross-entropy plus an L2 penalty around ``prior`` (damped Newton)."""
    prior_weights = np.array(prior)
    x = np.array(features, float).reshape(-1, len(prior_weights))
    y = np.array(targets)
    n = np.array(counts)
    weights = prior_weights
    for _ in range(_MOST_STEPS):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (n * (p - y)) + _RIDGE_PENALTY * (weights - prior_weights)
        hessian = (x.T * (n * p * (1 - p))) @ x + _RIDGE_PENALTY * np.eye(
            len(prior_weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights = weights - step / np.abs(x @ step).max(initial=1.0)
        if np.abs(step).max() < _TOLERANCE:
            break
    return weights.tolist()
