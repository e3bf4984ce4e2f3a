"""Estimate the accuracy of noisy voters from their agreement alone (Dawid and Skene, 1979).

Each voter labels an item 1 or -1, or abstains with 0. Every voter has its own accuracy and errs
independently of the others. Expectation-maximisation (EM) therefore needs only the item count for
each vote pattern. Spark computes these counts in a single pass, and there are at most
``3 ** len(voters)`` patterns regardless of corpus size.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from cineshard.llm.expressions import logistic

# The prior gives each voter a pseudocount of 16 correct votes out of 20.
_PRIOR_ACCURACY, _PRIOR_VOTES = 0.8, 20
# Clamp accuracies so that no voter gets a negative weight or becomes impossible to outvote.
_LEAST_ACCURACY, _MOST_ACCURACY = 0.5, 0.995
_MOST_ITERATIONS, _TOLERANCE = 200, 1e-7


@dataclass(frozen=True)
class LabelModel:
    """Per-voter accuracies, in vote order, and the prior probability of the positive class."""

    accuracies: Mapping[str, float]
    positive_share: float

    @classmethod
    def fit(
        cls,
        voters: Sequence[str],
        counts: Mapping[tuple[int, ...], int],
        positive_share: float | None = None,
    ) -> "LabelModel":
        """Estimate the voter accuracies, and the class prior unless ``positive_share`` is given.

        Items with fewer than two votes are ignored because they carry no agreement information.
        """
        pattern_counts = sorted(
            (votes, n) for votes, n in counts.items() if sum(map(abs, votes)) > 1
        )
        model = cls(dict.fromkeys(voters, _PRIOR_ACCURACY), positive_share or 0.5)
        for _ in range(_MOST_ITERATIONS):
            previous = model
            model = model._improved(pattern_counts, positive_share)
            if math.dist(previous._parameters(), model._parameters()) < _TOLERANCE:
                break
        return model

    def weights(self) -> list[float]:
        """Return the log-odds contribution of a positive vote from each voter."""
        return [logit(accuracy) for accuracy in self.accuracies.values()]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability that an item with these votes is positive."""
        log_likelihood_ratio = sum(
            weight * vote for weight, vote in zip(self.weights(), votes)
        )
        return sigmoid(logit(self.positive_share) + log_likelihood_ratio)

    def posterior(self, votes: Column) -> Column:
        """Return ``probability`` as a column expression over an array of votes."""
        terms = (votes[i] * weight for i, weight in enumerate(self.weights()))
        return logistic(sum(terms, F.lit(logit(self.positive_share))))

    def _improved(
        self,
        pattern_counts: Sequence[tuple[tuple[int, ...], int]],
        fixed_share: float | None,
    ) -> "LabelModel":
        posteriors = [
            (votes, n, self.probability(votes)) for votes, n in pattern_counts
        ]
        accuracies = {}
        for i, voter in enumerate(self.accuracies):
            votes_cast = [
                (n, p if v[i] > 0 else 1 - p) for v, n, p in posteriors if v[i]
            ]
            expected_correct = (
                sum(n * p for n, p in votes_cast) + _PRIOR_ACCURACY * _PRIOR_VOTES
            )
            accuracy = expected_correct / (sum(n for n, _ in votes_cast) + _PRIOR_VOTES)
            accuracies[voter] = min(max(accuracy, _LEAST_ACCURACY), _MOST_ACCURACY)
        share = (sum(n * p for _, n, p in posteriors) + 1) / (
            sum(n for _, n in pattern_counts) + 2
        )
        return LabelModel(accuracies, fixed_share or share)

    def _parameters(self) -> list[float]:
        return [*self.accuracies.values(), self.positive_share]


def logit(probability: float) -> float:
    return math.log(probability / (1 - probability))


def sigmoid(log_odds: float) -> float:
    return (1 + math.tanh(log_odds / 2)) / 2
