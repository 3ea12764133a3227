"""Conditional random fields over short chains of tokens: training, Viterbi decoding and loopy message passing."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import numpy as np

OUTSIDE, BEGIN, INSIDE = 0, 1, 2
LABELS = 3
#: Word-like runs and runs of punctuation.
TOKEN = re.compile(r"[\w+/.@%-]+|[^\w\s+/.@%-]+")


def shape(token: str) -> str:
    """Character classes of a token with run lengths in steps, as in ``d16`` or ``a4d2x``."""
    out = []
    for run in re.finditer(r"[0-9]+|[a-z]+|[A-Z]+|[^0-9a-zA-Z]+", token[:64]):
        text = run.group()
        kind = "d" if text[0].isdigit() else "a" if text[0].islower() and text[0].isascii() else "A" if text[0].isascii() and text[0].isalpha() else "x"
        out.append(kind if kind == "x" else f"{kind}{min(len(text), 3) if len(out) else min(16, 1 << len(text).bit_length() - 1)}")
    return "".join(out[:5]) + ("+" if len(out) > 5 else "")


def size_class(token: str) -> str:
    return f"n{min(64, 1 << max(0, len(token) - 1).bit_length())}"


class ChainModel:
    """Weights of label features and label transitions; no label may be inside without a begin before it."""

    def __init__(self):
        self.index: dict[str, int] = {}
        self.weights = np.zeros((0, LABELS))
        self.moves = np.zeros((LABELS, LABELS))
        self.moves[OUTSIDE, INSIDE] = -1e3

    def scores(self, features: Sequence[Iterable[str]]) -> np.ndarray:
        """Score of every label at every token; a chain always starts after an outside token."""
        out = np.zeros((len(features), LABELS))
        for k, own in enumerate(features):
            ids = [self.index[f] for f in own if f in self.index]
            if ids:
                out[k] = self.weights[ids].sum(axis=0)
        out[0] += self.moves[OUTSIDE]
        return out

    def marginals(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Label probabilities of tokens and of neighbouring pairs (forward and backward sums)."""
        n = len(scores)
        up, down = scores.copy(), np.zeros_like(scores)
        for k in range(1, n):
            up[k] += np.logaddexp.reduce(up[k - 1][:, None] + self.moves, axis=0)
        for k in range(n - 2, -1, -1):
            down[k] = np.logaddexp.reduce(self.moves + scores[k + 1] + down[k + 1], axis=1)
        total = np.logaddexp.reduce(up[-1])
        pairs = np.exp(up[:-1, :, None] + self.moves + (scores[1:] + down[1:])[:, None, :] - total)
        return np.exp(up + down - total), pairs

    def fit(self, chains: list[tuple[list[list[str]], list[int]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-3) -> "ChainModel":
        """Raise the likelihood of the labels by adaptive gradient steps, chain by chain in a fixed order."""
        for features, _ in chains:
            for own in features:
                for f in own:
                    self.index.setdefault(f, len(self.index))
        self.weights = np.zeros((len(self.index), LABELS))
        seen, seen_moves = np.full(len(self.index), 1e-2), np.full((LABELS, LABELS), 1e-2)
        order = np.random.Generator(np.random.PCG64(7))
        for _ in range(epochs):
            for at in order.permutation(len(chains)).tolist():
                features, labels = chains[at]
                single, pairs = self.marginals(self.scores(features))
                miss = np.eye(LABELS)[labels] - single
                for own, m in zip(features, miss):
                    ids = [self.index[f] for f in own]
                    seen[ids] += float(m @ m)
                    self.weights[ids] += (rate / np.sqrt(seen[ids]))[:, None] * (m - decay * self.weights[ids])
                if len(labels) > 1:
                    change = -pairs.sum(axis=0)
                    np.add.at(change, (labels[:-1], labels[1:]), 1)
                    seen_moves += change**2
                    step = rate / np.sqrt(seen_moves) * change
                    step[OUTSIDE, INSIDE] = 0
                    self.moves += step
        return self

    def viterbi(self, scores: np.ndarray) -> list[int]:
        """The likeliest labels of a chain."""
        best, back = scores[0], []
        for own in scores[1:]:
            ways = best[:, None] + self.moves
            back.append(ways.argmax(axis=0))
            best = ways.max(axis=0) + own
        path = [int(best.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def pass_messages(scores: np.ndarray, edges: np.ndarray, potentials: np.ndarray, damping: float = 0.3, tolerance: float = 1e-4) -> np.ndarray:
    """Label probabilities on a graph with loops, by damped sum-product messages.

    ``edges`` are pairs of rows of ``scores``; ``potentials[e]`` scores the labels of both ends.
    Messages go round until none changes by ``tolerance``; on a tree that gives exact marginals.
    Where they still swing after they had time to cross the whole graph, damping rises until
    they rest.
    """
    m = len(edges)
    source, target = np.concatenate((edges[:, 0], edges[:, 1])), np.concatenate((edges[:, 1], edges[:, 0]))
    table = np.concatenate((potentials, potentials.transpose(0, 2, 1)))
    reverse = np.concatenate((np.arange(m, 2 * m), np.arange(m)))
    sent = np.zeros((2 * m, scores.shape[1]))
    patience = 200 + 4 * len(scores)
    while m:
        belief = scores.copy()
        np.add.at(belief, target, sent)
        new = np.logaddexp.reduce((belief[source] - sent[reverse])[:, :, None] + table, axis=1)
        new -= np.logaddexp.reduce(new, axis=1)[:, None]
        change = (1 - damping) * np.abs(new - sent).max()
        sent = damping * sent + (1 - damping) * new
        if change < tolerance * 0.7:
            break
        patience -= 1
        if patience <= 0:
            damping, patience = (1 + damping) / 2, 100
    belief = scores.copy()
    np.add.at(belief, target, sent)
    return np.exp(belief - np.logaddexp.reduce(belief, axis=1)[:, None])
