"""Small gradient-boosted trees with monotonic constraints, scored as flat node arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class Trees:
    """All nodes of all trees in one set of arrays; a leaf points to itself."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """The likelihood of label 1 for each row of features."""
        raw, line = np.full(len(rows), self.bias), np.arange(len(rows))
        for root in self.roots:
            node = np.full(len(rows), root)
            for _ in range(self.depth):
                goes_left = rows[line, self.feature[node]] <= self.threshold[node]
                node = np.where(goes_left, self.left[node], self.right[node])
            raw += self.value[node]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def fit(rows: np.ndarray, y: np.ndarray, monotonic: dict[int, int], trees: int = 40, depth: int = 3,
        rate: float = 0.2, bins: int = 32, least: float = 1.0, penalty: float = 1.0) -> Trees:
    """Train by Newton steps on histograms.

    ``monotonic`` maps a feature's number to 1 (the score may only rise with it)
    or -1 (only fall).  Without rows, or with one label only, there are no trees
    and the answer is the smoothed share of label 1.
    """
    share = (y.sum() + 1) / (len(y) + 2)
    bias = float(np.log(share / (1 - share)))
    nodes: list[list[float]] = []
    roots: list[int] = []

    def done() -> Trees:
        table = np.array(nodes, dtype=np.float64).reshape(-1, 5)
        whole = [table[:, i].astype(np.int64) for i in (0, 2, 3)]
        return Trees(bias, depth, np.array(roots, dtype=np.int64), whole[0], table[:, 1], whole[1], whole[2], table[:, 4])

    if len(np.unique(y)) < 2:
        return done()
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(edge, column) for edge, column in zip(edges, rows.T)])
    raw = np.full(len(y), bias)

    def leaf_value(gradient, hessian):
        return -gradient / (hessian + penalty)

    def grow(members: np.ndarray, level: int, low: float, high: float) -> int:
        """Add the node of these rows; its values stay between ``low`` and ``high``."""
        g, h = gradient[members], hessian[members]
        here = len(nodes)
        value = float(np.clip(leaf_value(g.sum(), h.sum()), low, high))
        nodes.append([0, 0.0, here, here, rate * value])
        best = (1e-6, None)
        for f, edge in enumerate(edges if level < depth else []):
            if not len(edge):
                continue
            gl = np.cumsum(np.bincount(binned[members, f], g, len(edge) + 1))[:-1]
            hl = np.cumsum(np.bincount(binned[members, f], h, len(edge) + 1))[:-1]
            gr, hr = g.sum() - gl, h.sum() - hl
            gain = gl ** 2 / (hl + penalty) + gr ** 2 / (hr + penalty) - g.sum() ** 2 / (h.sum() + penalty)
            allowed = (hl >= least) & (hr >= least)
            allowed &= monotonic.get(f, 0) * (leaf_value(gr, hr) - leaf_value(gl, hl)) >= 0
            gain = np.where(allowed, gain, 0)
            k = int(np.argmax(gain))
            if gain[k] > best[0]:
                best = (gain[k], (f, k, leaf_value(gl[k], hl[k]), leaf_value(gr[k], hr[k])))
        if best[1]:
            f, k, below, above = best[1]
            middle = float(np.clip((below + above) / 2, low, high))
            goes_left = binned[members, f] <= k
            direction = monotonic.get(f, 0)
            left = grow(members[goes_left], level + 1, middle if direction < 0 else low, middle if direction > 0 else high)
            right = grow(members[~goes_left], level + 1, middle if direction > 0 else low, middle if direction < 0 else high)
            nodes[here][:4] = [f, edges[f][k], left, right]
        return here

    for _ in range(trees):
        chance = 1 / (1 + np.exp(-raw))
        gradient, hessian = chance - y, chance * (1 - chance)
        start = len(nodes)
        roots.append(grow(np.arange(len(y)), 0, -np.inf, np.inf))
        if len(nodes) == start + 1:
            break
        tree = done()
        node = np.full(len(y), start)
        for _ in range(depth):
            node = np.where(rows[np.arange(len(y)), tree.feature[node]] <= tree.threshold[node], tree.left[node], tree.right[node])
        raw += tree.value[node]
    return done()
