"""Context-tree weighting (CTW) over byte contexts, with each byte decomposed into eight binary decisions.

An n-gram is packed into an integer: the lowest ``depth`` bytes hold the context, with the most recent byte most
significant, and the next byte up holds the symbol that followed. A node key holds the context in its low bytes
and, above it, the bits decided so far prefixed with a sentinel 1. Shifting a key right by one byte drops the
oldest context byte, which gives the parent's key.
"""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from grainline.llm.kernels.words import find_run_starts


class NodeTotals(NamedTuple):
    """Bit counts and log probabilities summed over the children of each node at one depth, sorted by key."""

    key: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray


def _log_gamma(values: np.ndarray) -> np.ndarray:
    unique_values, inverse = np.unique(values, return_inverse=True)
    return np.array([math.lgamma(value) for value in unique_values])[inverse]


class ContextTreeLevel:
    """One tree level. Each node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's."""

    def __init__(self, totals: NodeTotals, *, leaves: bool = False):
        self.key = totals.key
        self.zeros = totals.zeros
        self.ones = totals.ones
        log_kt = (
            _log_gamma(totals.zeros + 0.5)
            + _log_gamma(totals.ones + 0.5)
            - _log_gamma(totals.zeros + totals.ones + 1)
        )
        log_kt -= math.log(math.pi)
        log_sum = np.logaddexp(log_kt, log_kt if leaves else totals.log_children)
        self.log_weighted = log_sum - math.log(2)
        self.own_share = np.ones(len(self.key)) if leaves else np.exp(log_kt - log_sum)

    def by_parent(self) -> NodeTotals:
        starts = find_run_starts(self.key >> 8)
        totals = (
            np.add.reduceat(values, starts)
            for values in (self.zeros, self.ones, self.log_weighted)
        )
        return NodeTotals(self.key[starts] >> 8, *totals)

    def chance_of_one(
        self, keys: np.ndarray, child_prob: np.ndarray | float
    ) -> np.ndarray:
        indices = np.searchsorted(self.key, keys)
        kt_prob = (self.ones[indices] + 0.5) / (
            self.zeros[indices] + self.ones[indices] + 1
        )
        return child_prob + self.own_share[indices] * (kt_prob - child_prob)


def iter_subtrees(
    ngrams: np.ndarray, counts: np.ndarray, depth: int, height: int
) -> Iterator[tuple]:
    """For each of the eight decisions, yield the n-grams' bits and leaf indices, and the ``height`` deepest levels.

    Levels are ordered from the leaves up.
    """
    symbols = ngrams >> 8 * depth
    contexts = ngrams & (1 << 8 * depth) - 1
    for remaining_bits in range(8, 0, -1):
        bits = symbols >> remaining_bits - 1 & 1
        keys, leaf_indices = np.unique(
            (symbols | 256) >> remaining_bits << 8 * depth | contexts,
            return_inverse=True,
        )
        zeros, ones = (
            np.bincount(leaf_indices, counts * (bits == bit)) for bit in (0, 1)
        )
        levels = [
            ContextTreeLevel(
                NodeTotals(keys, zeros, ones, np.zeros(len(keys))), leaves=True
            )
        ]
        while len(levels) < height:
            levels.append(ContextTreeLevel(levels[-1].by_parent()))
        yield bits, leaf_indices, levels


def code_lengths(
    ngrams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    top_levels: Sequence[ContextTreeLevel],
) -> np.ndarray:
    """Return the code length in bits of each n-gram's last byte given its context.

    The n-grams must form complete subtrees below ``top_levels``.
    """
    lengths = np.zeros(len(ngrams))
    for bits, leaf_indices, levels in iter_subtrees(
        ngrams, counts, depth, depth + 1 - len(top_levels)
    ):
        prob_one = 0.5
        for height, level in enumerate([*levels, *top_levels]):
            prob_one = level.chance_of_one(levels[0].key >> 8 * height, prob_one)
        lengths -= np.log2(
            np.where(bits, prob_one[leaf_indices], 1 - prob_one[leaf_indices])
        )
    return lengths
