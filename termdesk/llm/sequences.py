"""A linear-chain conditional random field with two labels.

Items (lines of a text, blocks of a page) carry a row of features. The field scores label 1
against label 0 for each item and each change of label between neighbours. All sequences
are stored end to end, and each step handles the items at one position of every sequence.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass
class ChainModel:
    weights: np.ndarray  # one per feature, for label 1 against label 0
    change: np.ndarray  # change[a, b]: score of label b after label a


def _steps(offsets: np.ndarray) -> Iterator[np.ndarray]:
    """Item numbers at position 0, 1, ... of all sequences that are that long, longest first."""
    lengths = np.diff(offsets)
    order = np.argsort(-lengths, kind="stable")
    starts, sorted_lengths = offsets[:-1][order], -lengths[order]
    for t in range(int(lengths.max(initial=0))):
        yield starts[: np.searchsorted(sorted_lengths, -t, "left")] + t


def _scores(model: ChainModel, features: np.ndarray) -> np.ndarray:
    return np.stack([np.zeros(len(features)), features @ model.weights], 1)


def viterbi(model: ChainModel, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The likeliest labels of every sequence; ties go to label 1."""
    score = _scores(model, features)
    back = np.zeros((len(features), 2), np.int8)
    steps = list(_steps(offsets))
    for before, now in zip(steps, steps[1:]):
        paths = score[before[: len(now)]][:, :, None] + model.change
        back[now] = np.where(paths[:, 1] >= paths[:, 0], 1, 0)
        score[now] += paths.max(1)
    labels = np.zeros(len(features), np.int8)
    for t in range(len(steps) - 1, -1, -1):
        now = steps[t]
        labels[now] = score[now, 1] >= score[now, 0]
        if t + 1 < len(steps):
            later = steps[t + 1]
            labels[now[: len(later)]] = back[later, labels[later]]
    return labels


def train(features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, rounds: int = 200, ridge: float = 1e-3) -> ChainModel:
    """Maximise the conditional likelihood of labelled sequences by gradient ascent (Adam).

    Without any items the model scores nothing, and ``viterbi`` then labels everything 1.
    """
    f = features.shape[1]
    theta = np.zeros(f + 4)
    if not len(features):
        return ChainModel(theta[:f], theta[f:].reshape(2, 2))
    steps = list(_steps(offsets))
    one_hot = np.eye(2)[labels]
    seen_change = np.zeros((2, 2))
    for before, now in zip(steps, steps[1:]):
        seen_change += one_hot[before[: len(now)]].T @ one_hot[now]
    mean, spread = np.zeros_like(theta), np.zeros_like(theta)
    for i in range(1, rounds + 1):
        model = ChainModel(theta[:f], theta[f:].reshape(2, 2))
        emit = _scores(model, features)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for before, now in zip(steps, steps[1:]):
            ahead[now] += np.logaddexp.reduce(ahead[before[: len(now)]][:, :, None] + model.change, 1)
        for before, now in zip(steps[-2::-1], steps[:0:-1]):
            behind[before[: len(now)]] = np.logaddexp.reduce(model.change + (emit + behind)[now][:, None, :], 2)
        both = ahead + behind
        total = np.logaddexp.reduce(both, 1)
        share = np.exp(both - total[:, None])
        change = np.zeros((2, 2))
        for before, now in zip(steps, steps[1:]):
            pair = ahead[before[: len(now)]][:, :, None] + model.change + (emit + behind)[now][:, None, :]
            change += np.exp(pair - total[now][:, None, None]).sum(0)
        slope = np.concatenate([features.T @ (one_hot - share)[:, 1], (seen_change - change).ravel()])
        slope = slope / len(features) - ridge * theta
        mean, spread = 0.9 * mean + 0.1 * slope, 0.99 * spread + 0.01 * slope**2
        theta = theta + 0.1 * (mean / (1 - 0.9**i)) / (np.sqrt(spread / (1 - 0.99**i)) + 1e-8)
    return ChainModel(theta[:f], theta[f:].reshape(2, 2))
