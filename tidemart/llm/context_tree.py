"""Context-tree weighting over bytes, each coded as eight binary decisions.

Every decision mixes Krichevsky-Trofimov estimates of all context depths, with
the weights that context-tree weighting derives from the counts. Branches of the
tree can be weighed apart: what they share is the small trunk of short contexts.
"""

from __future__ import annotations

from math import lgamma, log, pi

import numpy as np

#: Bytes of context. A context, the byte after it and its bits fill 64-bit keys.
DEPTH = 5
#: Contexts that share their latest bytes, this many, make up one branch of the tree.
STEM = 2
_BYTE = np.uint64(8)


def grams_of(data: np.ndarray, starts: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Each byte with the ``depth`` bytes before it in its text; the latest stand lowest."""
    wide = data.astype(np.uint64)
    grams = wide.copy()
    for d in range(1, depth + 1):
        grams[d:] |= wide[:-d] << np.uint64(8 * d)
    ends = np.r_[starts[1:], len(data)]
    for age in range(depth):  # the first bytes of a text have fewer before them
        at = (starts + age)[starts + age < ends]
        grams[at] &= np.uint64((1 << 8 * (age + 1)) - 1)
    return grams


def add_up(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sorted distinct keys, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[at], *(np.add.reduceat(c[order], at) if len(at) else c for c in counts)


def _log_gamma_half(n: np.ndarray) -> np.ndarray:
    """log Gamma(n + 1/2), by Stirling's series from 16 on."""
    small = np.array([lgamma(k + 0.5) for k in range(16)])
    x = np.maximum(n, 16) + 0.5
    series = (x - 0.5) * np.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x) - 1 / (360 * x**3)
    return np.where(n < 16, small[np.minimum(n, 15).astype(np.int64)], series)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives such a sequence."""
    x = zeros + ones + 1.0
    total = np.where(x < 16, np.array([0.0, *(lgamma(k) for k in range(1, 17))])[np.minimum(x, 16).astype(np.int64)],
                     (x - 0.5) * np.log(x) - x + 0.5 * log(2 * pi) + 1 / (12 * x))
    return _log_gamma_half(zeros) + _log_gamma_half(ones) - total - log(pi)


def _bit_nodes(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """The binary decisions that code the last bytes, with their zeros and ones."""
    keys, zeros, ones = [], [], []
    byte = grams & np.uint64(255)
    for b in range(8):
        bit = (byte >> np.uint64(7 - b)) & np.uint64(1)
        keys.append((grams & ~np.uint64(255)) | np.uint64(1 << b) | (byte >> np.uint64(8 - b)))
        zeros.append(np.where(bit == 0, counts, 0))
        ones.append(np.where(bit == 1, counts, 0))
    return add_up(*map(np.concatenate, (keys, zeros, ones)))


def _weigh(nodes: tuple[np.ndarray, ...], last: int, first: int) -> tuple[list, tuple[np.ndarray, ...]]:
    """Levels of ``last`` down to ``first`` context bytes, shortest first: keys, zeros, ones
    and the weight of a node's own estimate. Also the nodes above them, where the log
    probabilities of their branches are added up."""
    keys, zeros, ones, *split = nodes
    levels = []
    for d in range(last, first - 1, -1):
        own = _log_estimate(zeros, ones)
        both = np.logaddexp(own, split[0]) if split else own
        levels.append((keys, zeros, ones, np.exp(own - both)))
        weighted = both - log(2) if split else own
        keys, zeros, ones, *split = add_up(keys & np.uint64((1 << 8 * d) - 1), zeros, ones, weighted)
    return levels[::-1], (keys, zeros, ones, *split)


def _mix(levels: list, first: int, above: tuple[np.ndarray, ...] | None) -> tuple[list, tuple[np.ndarray, ...]]:
    """The probability of a one at every node, and what longer contexts add theirs to."""
    known = []
    for d, (keys, zeros, ones, stays) in enumerate(levels, first):
        mixed, reach = np.zeros(len(keys)), np.ones(len(keys))
        if above is not None:
            at = np.searchsorted(above[0], keys & np.uint64((1 << 8 * d) - 1))
            mixed, reach = above[1][at], above[2][at]
        estimate = (ones + 0.5) / (zeros + ones + 1)
        known.append((keys, mixed + reach * estimate))
        above = keys, mixed + reach * stays * estimate, reach * (1 - stays)
    return known, above


def branch_of(grams: np.ndarray, branches: int) -> np.ndarray:
    """The branch of each gram. Contexts of ``STEM`` bytes or more lie whole in one branch."""
    stem = (grams >> _BYTE) & np.uint64((1 << 8 * STEM) - 1)
    return ((stem * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(branches)).astype(np.int64)


def branch_sums(grams: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """What a branch adds to the nodes of the trunk: keys, zeros, ones and log probabilities."""
    return _weigh(_bit_nodes(grams, counts), DEPTH, STEM)[1]


class Trunk:
    """The contexts shorter than ``STEM`` bytes: few, however many texts there are."""

    def __init__(self, sums: tuple[np.ndarray, ...]):
        """``sums`` are those of all branches, one after another."""
        self.known, self.above = _mix(_weigh(add_up(*sums), STEM - 1, 0)[0], 0, None)


class ContextTree:
    """The probability of a one at every binary node, all depths mixed."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]]):
        """``levels[d]`` has grams of ``d`` context bytes and one more, with counts.
        Shorter contexts add up the counts of the last level."""
        last = len(levels) - 1
        self.known = _mix(_weigh(_bit_nodes(*levels[last]), last, 0)[0], 0, None)[0]

    @classmethod
    def branch(cls, trunk: Trunk, grams: np.ndarray, counts: np.ndarray) -> ContextTree:
        """The tree as far as grams of one branch need it."""
        tree = cls.__new__(cls)
        own = _weigh(_bit_nodes(grams, counts), DEPTH, STEM)[0]
        tree.known = trunk.known + _mix(own, STEM, trunk.above)[0]
        return tree

    def log10(self, grams: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each gram, given the others."""
        total = np.zeros(len(grams))
        byte = grams & np.uint64(255)
        for b in range(8):
            node = (grams & ~np.uint64(255)) | np.uint64(1 << b) | (byte >> np.uint64(8 - b))
            one = np.full(len(grams), 0.5)
            open_ = np.arange(len(grams))
            for d, (keys, ones) in reversed(list(enumerate(self.known))):  # the deepest context that is known
                if not len(open_) or not len(keys):
                    continue
                key = node[open_] & np.uint64((1 << 8 * (d + 1)) - 1)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                known = keys[at] == key
                one[open_[known]] = ones[at[known]]
                open_ = open_[~known]
            bit = (byte >> np.uint64(7 - b)) & np.uint64(1)
            total += np.log10(np.where(bit == 1, one, 1 - one))
        return total
