"""Gradient-boosted decision trees, stored as flat node arrays.

``fit_trees`` takes rows that fit in memory, ``fit_examples`` a DataFrame of any size. Scoring
is a walk over arrays that moves all rows one level down at a time, for use inside Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

# Examples that one task goes through for each level of a tree, about.
TASK_ROWS = 100_000


@dataclass(frozen=True)
class Trees:
    """Complete binary trees: node ``i`` of a tree has the children ``2i + 1`` and ``2i + 2``.

    ``feature`` and ``threshold`` have a row per tree and a column per inner node, ``leaf`` a
    column per leaf. A row goes right where its feature exceeds the threshold.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Of label 1, for each row of features."""
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf, strict=True):
            total += leaf[_nodes(rows, feature, threshold, inner) - inner]
        return 1 / (1 + np.exp(-total))


def _nodes(rows: np.ndarray, feature: np.ndarray, threshold: np.ndarray, start: int) -> np.ndarray:
    """The node that each row reaches in the level whose first node is ``start``."""
    every = np.arange(len(rows))
    node = np.zeros(len(rows), np.int64)
    while len(rows) and node[0] < start:
        node = 2 * node + 1 + (rows[every, feature[node]] > threshold[node])
    return node


def _best_splits(
    sums: Callable[[int], tuple[np.ndarray, np.ndarray]], cuts: list[np.ndarray], signs: np.ndarray, width: int, smoothing: float, least_weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature and threshold of the best split of each node in a level, and the middle of its branches' values.

    ``sums`` gives the slopes and weights of a feature, by node and bin. A node that is better
    left whole has an infinite threshold.
    """
    feature, threshold = np.zeros(width, int), np.full(width, np.inf)
    best, middle = np.full(width, 1e-6), np.zeros(width)
    for j, cut in enumerate(cuts):
        if not len(cut):
            continue
        g, h = (x.cumsum(axis=1) for x in sums(j))
        gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
        left, right = gl / (hl + smoothing), gr / (hr + smoothing)
        gain = gl * left + gr * right - g[:, -1:] ** 2 / (h[:, -1:] + smoothing)
        gain[(hl < least_weight) | (hr < least_weight) | (signs[j] * (right - left) < 0)] = 0
        at = gain.argmax(axis=1)
        every = np.arange(width)
        better = gain[every, at] > best
        best[better] = gain[every, at][better]
        feature[better] = j
        threshold[better] = cut[at[better]]
        middle[better] = ((left + right) / 2)[every, at][better]
    return feature, threshold, middle


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    monotonic: Sequence[int] | None = None,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 48,
    smoothing: float = 1.0,
    least_weight: float = 2.0,
) -> Trees:
    """Trees that fit ``labels`` (0 or 1) by Newton steps on the logistic loss.

    ``monotonic`` has one entry per feature: with 1 the probability never falls as the feature
    grows, with -1 it never rises, and 0 leaves it free. A split that breaks the order is not
    taken, and the values of the branches below a split stay on their side of its middle.
    Without rows, or with one label only, the result is the smoothed share of label 1.
    """
    n, features = rows.shape
    signs = np.zeros(features, int) if monotonic is None else np.asarray(monotonic)
    share = (labels.sum() + 0.5) / (n + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2**depth - 1
    if not n or labels.min() == labels.max():
        return Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), base)
    cuts = [np.unique(np.quantile(rows[:, j], np.linspace(0, 1, bins + 1)[1:-1])) for j in range(features)]
    binned = np.stack([np.searchsorted(c, rows[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    score = np.full(n, base)
    out_feature, out_threshold, out_leaf = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, weight = labels - p, p * (1 - p)
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        node = np.zeros(n, int)
        for start in (2**d - 1 for d in range(depth)):
            width = start + 1

            def sums(j: int) -> tuple[np.ndarray, np.ndarray]:
                size = len(cuts[j]) + 1
                cell = (node - start) * size + binned[:, j]
                return tuple(np.bincount(cell, x, width * size).reshape(width, size) for x in (slope, weight))

            level = slice(start, start + width)
            feature[level], threshold[level], middle = _best_splits(sums, cuts, signs, width, smoothing, least_weight)
            for i in range(width):
                parent, sign = start + i, signs[feature[start + i]] if threshold[start + i] < np.inf else 0
                for child, side in ((2 * parent + 1, -1), (2 * parent + 2, 1)):
                    low[child], high[child] = low[parent], high[parent]
                    if sign:
                        bound = float(np.clip(middle[i], low[parent], high[parent]))
                        low[child], high[child] = (bound, high[child]) if side == sign else (low[child], bound)
            node = 2 * node + 1 + (rows[np.arange(n), feature[node]] > threshold[node])
        leaves = node - inner
        value = np.bincount(leaves, slope, inner + 1) / (np.bincount(leaves, weight, inner + 1) + smoothing)
        value = rate * np.clip(value, low[inner:], high[inner:])
        score += value[leaves]
        out_feature.append(feature)
        out_threshold.append(threshold)
        out_leaf.append(value)
    return Trees(np.array(out_feature), np.array(out_threshold), np.array(out_leaf), base)


def fit_examples(
    examples: DataFrame,
    limit: int,
    trees: int = 60,
    depth: int = 4,
    rate: float = 0.2,
    bins: int = 48,
    smoothing: float = 1.0,
    least_weight: float = 2.0,
) -> Trees:
    """:func:`fit_trees` on every row of ``examples``: arrays ``features`` of one length, and a ``label`` of 0 or 1.

    Up to ``limit`` rows are fitted in memory. More of them stay in their tasks: each level of a
    tree takes one job, which returns the sums by node, feature and bin (256 at most) that the
    splits are chosen from.
    """
    n, positive, features = examples.agg(F.count("*"), F.sum("label"), F.max(F.size("features"))).first()
    if n <= limit:
        known = examples.select("features", "label").toPandas()
        rows = np.array(known["features"].tolist(), float).reshape(n, features or 0)
        return fit_trees(rows, known["label"].to_numpy(float), None, trees, depth, rate, bins, smoothing, least_weight)
    steps = F.array(*[F.lit(float(step)) for step in np.linspace(0, 1, bins + 1)[1:-1]])
    cuts = [np.unique(values) for values in examples.agg(*[F.percentile(F.element_at("features", j + 1), steps) for j in range(features)]).first()]
    blocks = _binned_blocks(examples, cuts, -(-n // TASK_ROWS)).persist(StorageLevel.MEMORY_AND_DISK)

    def level_sums(grown: Trees, feature: np.ndarray, threshold: np.ndarray, start: int) -> np.ndarray:
        width = start + 1

        def run(block: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
            rows, labels, counts = block
            p = grown.probability(rows)
            node = _nodes(rows, feature, threshold, start) - start
            # Multiples of a power of two have the same sum in any order.
            both = [np.rint(x * 2.0**24) / 2.0**24 * counts for x in (labels - p, p * (1 - p))]
            sums = [np.bincount(node * bins + rows[:, j], x, width * bins) for x in both for j in range(features)]
            return np.array(sums).reshape(2, features, width, bins)

        return blocks.map(run).treeReduce(np.add)

    # The trees grow on numbers of bins: a value exceeds a cut if its bin's number exceeds the cut's.
    places = [np.arange(len(cut)) for cut in cuts]
    inner, share = 2**depth - 1, (positive + 0.5) / (n + 1)
    grown = Trees(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, inner + 1)), float(np.log(share / (1 - share))))
    for _ in range(trees if 0 < positive < n else 0):
        feature, threshold = np.zeros(inner, int), np.full(inner, np.inf)
        for start in (2**d - 1 for d in range(depth)):
            sums, level = level_sums(grown, feature, threshold, start), slice(start, 2 * start + 1)
            feature[level], threshold[level], _ = _best_splits(lambda j, s=sums: s[:, j, :, : len(cuts[j]) + 1], places, np.zeros(features), start + 1, smoothing, least_weight)
        # The last level's sums on both sides of its splits are those of the leaves.
        every = np.arange(start + 1)
        running = sums[:, feature[level], every].cumsum(axis=2)
        left = running[:, every, np.minimum(threshold[level], bins - 1).astype(int)]
        slope, weight = np.stack([left, running[:, :, -1] - left], axis=2).reshape(2, -1)
        leaf = rate * slope / (weight + smoothing)
        grown = Trees(np.vstack([grown.feature, feature]), np.vstack([grown.threshold, threshold]), np.vstack([grown.leaf, leaf]), grown.base)
    blocks.unpersist()
    values = [cuts[j][int(at)] if at < np.inf else at for j, at in zip(grown.feature.flat, grown.threshold.flat, strict=True)]
    return Trees(grown.feature, np.reshape(values, grown.threshold.shape), grown.leaf, grown.base)


def _binned_blocks(examples: DataFrame, cuts: list[np.ndarray], tasks: int) -> RDD:
    """A block for each task: the bins of its different rows, with their labels and how often each occurs."""

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, len(cuts))
            columns = [np.searchsorted(cut, rows[:, j], side="left") for j, cut in enumerate(cuts)]
            cells = np.stack([*columns, batch.column(1).to_numpy(zero_copy_only=False)], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([cells.tobytes()], pa.binary())], names=["cells"])

    def merged(parts: Iterator[Row]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        cells = [np.frombuffer(part.cells, np.uint8).reshape(-1, len(cuts) + 1) for part in parts]
        if cells:
            rows, counts = np.unique(np.concatenate(cells), axis=0, return_counts=True)
            yield rows[:, :-1].astype(np.int64), rows[:, -1].astype(float), counts

    return examples.select("features", "label").mapInArrow(binned, "cells binary").rdd.coalesce(tasks).mapPartitions(merged)
