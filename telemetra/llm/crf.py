"""A linear-chain conditional random field in numpy.

Chains lie one after another in flat arrays, with their starts and lengths.
Each step handles all chains that are still going on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Chains:
    """Labels with the weights of features, of neighbouring labels, and of the first and last label of a chain."""

    labels: tuple[str, ...]
    features: dict[str, int]
    weights: np.ndarray
    follow: np.ndarray
    first: np.ndarray
    last: np.ndarray

    def score(self, features: list[str]) -> np.ndarray:
        """The weight that the features give each label; unknown ones count nothing."""
        return self.weights[[self.features[f] for f in features if f in self.features]].sum(axis=0)


def _active(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chains from long to short, and how many of them reach each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(int(lengths.max(initial=0)))
    return order, len(lengths) - np.searchsorted(np.sort(lengths), steps, side="right")


def viterbi(scores: np.ndarray, starts: np.ndarray, lengths: np.ndarray, follow: np.ndarray, first: np.ndarray,
            last: np.ndarray) -> np.ndarray:
    """The best label (its number) at each position of each chain of one position or more."""
    out = np.zeros(len(scores), dtype=np.int64)
    if not len(starts):
        return out
    order, reach = _active(lengths)
    at, back = starts[order], np.zeros(scores.shape, dtype=np.int8)
    best = scores[at] + first
    for t in range(1, len(reach)):
        k = reach[t]
        ways = best[:k, :, None] + follow
        back[at[:k] + t] = ways.argmax(axis=1)
        best[:k] = ways.max(axis=1) + scores[at[:k] + t]
    label = (best + last).argmax(axis=1)
    for t in range(len(reach) - 1, -1, -1):
        k = reach[t]
        out[at[:k] + t] = label[:k]
        label[:k] = back[at[:k] + t, label[:k]]
    return out


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def fit_chains(examples: list[list[tuple[list[str], str]]], steps: int = 200, decay: float = 0.01, rate: float = 0.3) -> Chains:
    """Fit the field to labelled chains, lists of (features, label), by gradient steps on their likelihood."""
    examples = [x for x in examples if x]
    labels = tuple(sorted({y for chain in examples for _, y in chain}))
    names = {f: i for i, f in enumerate(sorted({f for chain in examples for fs, _ in chain for f in fs}))}
    lengths = np.array([len(x) for x in examples], dtype=np.int64)
    starts = np.cumsum(lengths) - lengths
    place = np.array([i for i, (fs, _) in enumerate(p for chain in examples for p in chain) for _ in fs], dtype=np.int64)
    used = np.array([names[f] for chain in examples for fs, _ in chain for f in fs], dtype=np.int64)
    truth = np.array([labels.index(y) for chain in examples for _, y in chain], dtype=np.int64)
    n, k = len(truth), len(labels)
    order, reach = _active(lengths)
    at, ends = starts[order], (starts + lengths - 1)[order]
    onehot = np.eye(k)[truth]
    inner = np.setdiff1d(np.arange(n), starts)
    seen = np.zeros((k, k))
    np.add.at(seen, (truth[inner - 1], truth[inner]), 1)
    params = [np.zeros((len(names), k)), np.zeros((k, k)), np.zeros(k), np.zeros(k)]
    squares = [np.full(p.shape, 1e-3) for p in params]
    for _ in range(steps):
        weights, follow, first, last = params
        scores = np.zeros((n, k))
        np.add.at(scores, place, weights[used])
        ahead, behind = np.zeros((n, k)), np.zeros((n, k))
        ahead[at] = scores[at] + first
        for t in range(1, len(reach)):
            here = at[:reach[t]] + t
            ahead[here] = _logsum(ahead[here - 1][:, :, None] + follow, 1) + scores[here]
        behind[ends] = last
        for t in range(len(reach) - 1, 0, -1):
            here = at[:reach[t]] + t
            behind[here - 1] = _logsum(follow + (scores[here] + behind[here])[:, None, :], 2)
        total = np.repeat(_logsum(ahead[starts + lengths - 1] + last, 1), lengths)
        chance = np.exp(ahead + behind - total[:, None])
        pairs = np.exp(ahead[inner - 1][:, :, None] + follow + (scores[inner] + behind[inner])[:, None, :] - total[inner][:, None, None])
        off = onehot - chance
        by_feature = np.zeros_like(weights)
        np.add.at(by_feature, used, off[place])
        slopes = [by_feature, seen - pairs.sum(axis=0), off[starts].sum(axis=0), off[starts + lengths - 1].sum(axis=0)]
        for p, square, slope in zip(params, squares, slopes):
            slope -= decay * p
            square += slope ** 2
            p += rate * slope / np.sqrt(square)
    return Chains(labels, names, *params)
