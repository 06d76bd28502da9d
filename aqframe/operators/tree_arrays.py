"""Regression trees as plain arrays: where rows fall, sums per node, and the splits that follow from the sums.

Executors load this module alone, which takes a fraction of the time that Spark's machine-learning package takes.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa

RANGES = 32

#: The range number in place of a split's limit where a node has no split.
CLOSED = 255


def range_limits(values: np.ndarray) -> np.ndarray:
    """Limits that divide values into up to 32 ranges of about equal counts, midway between neighbouring values."""
    distinct, counts = np.unique(values, return_counts=True)
    middles = (distinct[1:] + distinct[:-1]) / 2.0
    if len(middles) < RANGES:
        return middles
    below, step, limits = np.cumsum(counts), len(values) / RANGES, []
    for i, middle in enumerate(middles):
        wanted = step * (len(limits) + 1)
        if abs(below[i] - wanted) < abs(below[i + 1] - wanted):
            limits.append(middle)
    return np.array(limits[: RANGES - 1])


def placed(features: np.ndarray, limits: Sequence[np.ndarray]) -> np.ndarray:
    """The range number of every value, one row per feature."""
    return np.stack([np.searchsorted(limit, column) for limit, column in zip(limits, features.T, strict=True)]).astype(np.uint8)


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """An array column whose arrays all have ``width`` numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


@dataclass
class Tree:
    """A binary tree of fixed depth, its nodes numbered level by level; rows go right above range ``cut`` of ``feature``."""

    feature: np.ndarray
    cut: np.ndarray
    values: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> Tree:
        inner = (1 << depth) - 1
        return cls(np.zeros(inner, np.uint8), np.full(inner, CLOSED, np.uint8), np.zeros(1))

    def leaves(self, places: np.ndarray, depth: int) -> np.ndarray:
        """Each row's node at a depth, numbered from the left."""
        n = places.shape[1]
        node, flat, row = np.zeros(n, np.uint8), places.reshape(-1), np.arange(n)
        for level in range(depth):
            first = (1 << level) - 1
            feature, cut = self.feature[first : 2 * first + 1], self.cut[first : 2 * first + 1]
            if level < 5:
                right = np.zeros(n, bool)
                for k in np.flatnonzero(cut != CLOSED).tolist():
                    right |= (node == k) & (places[feature[k]] > cut[k])
            else:
                at = node.astype(np.intp)
                right = flat.take((feature.astype(np.intp) * n).take(at) + row) > cut.take(at)
            node = node * np.uint8(2) + right
        return node

    def predict(self, places: np.ndarray) -> np.ndarray:
        return self.values.take(self.leaves(places, len(self.values).bit_length() - 1))


def node_sums(places: np.ndarray, node: np.ndarray, nodes: int, weight: np.ndarray | None, target: np.ndarray) -> np.ndarray:
    """Weights and weighted targets added up per feature, node and range."""
    out = np.empty((2, len(places), nodes * RANGES))
    first = node.astype(np.intp) * RANGES
    at = np.empty_like(first)
    for f, place in enumerate(places):
        at[:] = place  # adding numbers of unlike types takes several times as long
        at += first
        out[0, f] = np.bincount(at, weight, nodes * RANGES)
        out[1, f] = np.bincount(at, target, nodes * RANGES)
    return out.reshape(2, len(places), nodes, RANGES)


def side_sums(places: np.ndarray, node: np.ndarray, smaller: np.ndarray, weight: np.ndarray | None, target: np.ndarray) -> np.ndarray:
    """Sums as of :func:`node_sums`, only for the smaller side of every split; :func:`both_sides` gives the others."""
    chosen = smaller.take(node)
    if weight is not None:
        chosen &= weight > 0
    rows = np.flatnonzero(chosen)
    target = target.take(rows)
    if weight is not None:
        weight = weight.take(rows)
        target *= weight
    return node_sums(places.take(rows, axis=1), node.take(rows) >> 1, max(len(smaller) // 2, 1), weight, target)


def both_sides(sums: np.ndarray, above: np.ndarray, smaller: np.ndarray) -> np.ndarray:
    """Sums of all nodes of a level, from those of the smaller sides and of the level above."""
    out, nodes = np.repeat(above, 2, axis=2), np.flatnonzero(smaller)
    out[:, :, nodes] = sums
    out[:, :, nodes ^ 1] -= sums
    return out


def smaller_sides(sums: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """For each node of the next level, whether it has the smaller weight of its split's two sides."""
    below = sums[0, feature, np.arange(len(feature))].cumsum(axis=1)
    left = below[np.arange(len(feature)), np.minimum(cut, RANGES - 1)] * 2 < below[:, -1]
    return np.column_stack([left, ~left]).reshape(-1)


def pair_sums(places: np.ndarray, node: np.ndarray, nodes: int, target: np.ndarray) -> np.ndarray:
    """Rows and targets added up per pair of features, node and both ranges."""
    pairs, size = list(combinations(range(len(places)), 2)), nodes * RANGES * RANGES
    out = np.empty((2, len(pairs), size))
    first = [(node.astype(np.intp) * RANGES + place) * RANGES for place in places]
    for p, (a, b) in enumerate(pairs):
        at = first[a] + places[b]
        out[0, p] = np.bincount(at, None, size)
        out[1, p] = np.bincount(at, target, size)
    return out.reshape(2, len(pairs), nodes, RANGES, RANGES)


def from_pairs(sums: np.ndarray, width: int) -> np.ndarray:
    """The sums per feature, node and range that sums over pairs contain."""
    pairs = list(combinations(range(width), 2))
    return np.stack([sums[:, pairs.index((0, f) if f else (0, 1))].sum(axis=2 if f else 3) for f in range(width)], axis=1)


def of_children(sums: np.ndarray, single: np.ndarray, feature: np.ndarray, cut: np.ndarray) -> np.ndarray:
    """Sums per feature, node and range one level further down, once the splits are known."""
    width, nodes = single.shape[1:3]
    out = np.zeros((2, width, 2 * nodes, RANGES))
    for k, (chosen, limit) in enumerate(zip(feature, cut, strict=True)):
        for f in range(width):
            if f == chosen:
                table = single[:, f, k, :, None] * np.eye(RANGES)
            else:
                table = sums[:, list(combinations(range(width), 2)).index((min(f, chosen), max(f, chosen))), k]
                table = table if chosen < f else table.transpose(0, 2, 1)
            out[:, f, 2 * k] = table[:, : int(limit) + 1].sum(axis=1)
            out[:, f, 2 * k + 1] = table[:, int(limit) + 1 :].sum(axis=1)
    return out


def _best_splits(sums: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node, the feature and range whose split lowers the squared error most, and the means of both sides."""
    below = sums.cumsum(axis=3)
    (w, s), (all_w, all_s) = below[..., :-1], below[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        whole = all_s * all_s / all_w
        gain = s * s / w + (all_s - s) ** 2 / (all_w - w) - whole
        gain = np.where((w > 0) & (w < all_w) & allowed.T[..., None] & (gain > 1e-12 * whole), gain, 0.0)
        by_node = gain.transpose(1, 0, 2).reshape(gain.shape[1], -1)
        feature, cut = np.divmod(by_node.argmax(axis=1), RANGES - 1)
        node = np.arange(len(feature))
        split = by_node.max(axis=1) > 0
        w, s, all_w, all_s = w[feature, node, cut], s[feature, node, cut], all_w[0, :, 0], all_s[0, :, 0]
        mean = all_s / all_w
        means = np.column_stack([np.where(split, s / w, mean), np.where(split, (all_s - s) / (all_w - w), mean)])
    return feature.astype(np.uint8), np.where(split, cut, CLOSED).astype(np.uint8), means.reshape(-1)


@functools.cache
def _poisson() -> np.ndarray:
    """A number for each of 2^16 equally likely draws, in the shares of the Poisson distribution with mean 1."""
    limits = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(9)]) * (1 << 16)
    return np.searchsorted(limits, np.arange(1 << 16), side="right").astype(np.float64)


def drawn(seed: int, tree: int, hashes: np.ndarray) -> np.ndarray:
    """How often each row of a block is in a tree's bootstrap sample."""
    turn, odd = np.random.default_rng([seed, tree]).integers(0, 1 << 32, 2, dtype=np.uint32)
    mixed = (hashes ^ turn) * (odd | np.uint32(1))
    return _poisson().take(((mixed ^ (mixed >> np.uint32(15))) * np.uint32(0x846CA68B)) >> np.uint32(16))


def add_level(tree: Tree, level: int, sums: np.ndarray, allowed: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Split the nodes of a level, and return the splits."""
    first = (1 << level) - 1
    allowed = np.ones((first + 1, sums.shape[1]), bool) if allowed is None else allowed
    if level:  # the sides of a node without a split stay as they are
        allowed = allowed & np.repeat(tree.cut[first // 2 : first] != CLOSED, 2)[:, None]
    feature, cut, means = _best_splits(sums, allowed)
    tree.feature[first : 2 * first + 1], tree.cut[first : 2 * first + 1], tree.values = feature, cut, np.nan_to_num(means)
    return feature, cut
