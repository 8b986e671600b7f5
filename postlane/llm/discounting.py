"""Interpolated absolute discounting within one shard of an n-gram model.

A shard's *windows* are its distinct highest-order n-grams, sorted, with their counts in the last column. Lower-order
n-grams are their prefixes. Windows and n-grams are stored as arrays of shape (columns, rows).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

from postlane.llm.arrays import (
    lengths_to_offsets,
    searchsorted_rows,
    run_offsets,
    run_start_mask,
)
from postlane.llm.word_ids import BOUNDARY

# Probabilities are quantised to integer costs: -log10(probability) times this factor, rounded.
COSTS_PER_DECADE = 256


@dataclass(frozen=True)
class NgramEstimates:
    """The sorted n-grams of one order, with the conditional ``probability`` of each n-gram's last word.

    ``fallback_cost`` is the cost of that word if this entry were absent. ``backoff_cost`` is added for the word
    following the n-gram, unless a matching higher-order entry cancels it.
    """

    grams: np.ndarray
    probability: np.ndarray
    fallback_cost: np.ndarray
    backoff_cost: np.ndarray

    @property
    def costs(self) -> np.ndarray:
        return np.stack(
            [
                _probability_to_cost(self.probability),
                self.fallback_cost,
                self.backoff_cost,
            ]
        )


@dataclass(frozen=True)
class NgramEstimator:
    """Estimates n-gram probabilities using the small set of corpus-wide statistics that every shard needs.

    Word ids after the boundary token are assigned by descending count, so each id range starting at an entry of
    ``first_ids`` shares one entry of ``counts``. For ``n`` tokens there are at most about ``sqrt(2 * n)`` ranges.
    ``kept`` is the total discounted count of the bigrams starting with each of the lowest ids, which span several shards.
    """

    discount: float
    smoothed_tokens: int
    first_ids: np.ndarray
    counts: np.ndarray
    kept: np.ndarray

    def levels(
        self,
        windows: np.ndarray,
        shared_ids: np.ndarray,
        max_order: int,
        get_suffix_probability: Callable[[np.ndarray], np.ndarray],
    ) -> Iterator[NgramEstimates]:
        """Yield a shard's estimates for each order up to ``max_order``.

        ``shared_ids`` are the lowest word ids in this shard, whose bigrams span several shards. For trigrams and
        above, ``get_suffix_probability`` returns the probability of each n-gram without its first word.
        """
        grams = np.union1d(shared_ids, windows[0, run_start_mask(windows[0])])[None]
        context_counts = self._count(grams[0])
        probability = self._probability(grams[0])
        fallback_cost = np.zeros_like(grams[0])
        for order in range(2, max_order + 1):
            next_grams, counts = extract_ngrams(windows, order, self.discount)
            parents = searchsorted_rows(grams, next_grams[:-1])
            discounted_counts = (
                np.bincount(parents, counts, len(context_counts))
                - np.bincount(parents, minlength=len(context_counts)) * self.discount
            )
            if order == 2:
                discounted_counts[: len(shared_ids)] = self.kept[shared_ids]
            backoff = 1 - discounted_counts / np.maximum(context_counts, 1)
            backoff_cost = _probability_to_cost(backoff)
            yield NgramEstimates(grams, probability, fallback_cost, backoff_cost)

            suffix_probability = (
                self._probability(next_grams[1])
                if order == 2
                else get_suffix_probability(next_grams)
            )
            probability = (counts - self.discount) / context_counts[parents] + backoff[
                parents
            ] * suffix_probability
            grams = next_grams
            context_counts = counts
            fallback_cost = backoff_cost[parents] + _probability_to_cost(
                suffix_probability
            )
        yield NgramEstimates(
            grams, probability, fallback_cost, np.zeros_like(fallback_cost)
        )

    def _count(self, word_ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.first_ids, word_ids, "right") - 1]

    def _probability(self, word_ids: np.ndarray) -> np.ndarray:
        return (self._count(word_ids) + 1) / self.smoothed_tokens


def extract_ngrams(
    windows: np.ndarray, order: int, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-grams of one order that cross no document boundary and exceed ``discount``, with their counts."""
    offsets = run_offsets(*windows[:order])
    run_starts = offsets[:-1]
    counts = np.diff(lengths_to_offsets(windows[-1])[offsets])
    keep_mask = (counts > discount) & (windows[1 : order - 1] != BOUNDARY).all(axis=0)[
        run_starts
    ]
    return windows[:order].take(run_starts[keep_mask], axis=1), counts[keep_mask]


def _probability_to_cost(probability: np.ndarray) -> np.ndarray:
    return np.rint(-np.log10(probability) * COSTS_PER_DECADE).astype(np.int32)
