"""Isolation forest anomaly scoring (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfrank.llm.documents import bounded_sample, map_batches
from shelfrank.operators.batches import to_matrix

_HEIGHT = 8
_LEAVES = ROWS_PER_TREE = 2**_HEIGHT


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, stored one per array row. The root is node 1, and node n has children 2n and 2n+1.

    A branch that terminates early has infinite split thresholds (``cuts``), so all its rows reach its leftmost leaf.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray

    def leaves(self, points: np.ndarray) -> np.ndarray:
        """Return the forest-wide index of the leaf that each point reaches in each tree."""
        offsets = np.arange(len(self.cuts)) * _LEAVES
        node = np.ones((len(points), len(self.cuts)), int)
        for _ in range(_HEIGHT):
            values = np.take_along_axis(
                points, self.features.take(offsets + node), axis=1
            )
            node = 2 * node + (values > self.cuts.take(offsets + node))
        return offsets + node - _LEAVES


def anomaly_score(
    rows: DataFrame, key_columns: list[str], num_trees: int = 100, seed: int = 42
) -> Column:
    """Fit a forest on ``features`` and return a score column: about 0.5 or less for inliers, up to 1 for outliers.

    As in the original algorithm, each tree is built from ``ROWS_PER_TREE`` sampled rows. The leaf sizes used for
    the path length adjustment are then computed over all rows.
    """
    sample = (
        bounded_sample(rows, num_trees * ROWS_PER_TREE, *key_columns)
        .select("features")
        .toArrow()["features"]
    )
    if len(sample) < 2:
        return F.lit(0.5)
    subsample_size = min(len(sample), ROWS_PER_TREE)
    forest = _fit_forest(
        to_matrix(sample), num_trees, subsample_size, np.random.default_rng(seed)
    )

    leaf_counts = map_batches(
        rows.select("features"), _count_leaves, "leaf long, count long", forest
    )
    leaf, count = map(
        np.asarray, leaf_counts.groupBy("leaf").agg(F.sum("count")).toArrow().columns
    )
    leaf_sizes = (
        subsample_size
        * num_trees
        * np.bincount(leaf, count, num_trees * _LEAVES).reshape(num_trees, _LEAVES)
        / count.sum()
    )
    forest = replace(
        forest,
        path_lengths=(forest.path_lengths + _average_path_length(leaf_sizes))
        / _average_path_length(subsample_size),
    )

    @F.arrow_udf("double")
    def compute_score(features: pa.Array) -> pa.Array:
        return pa.array(
            2
            ** -forest.path_lengths.take(forest.leaves(to_matrix(features))).mean(
                axis=1
            )
        )

    return compute_score("features")


def _fit_forest(
    sample: np.ndarray, num_trees: int, subsample_size: int, rng: np.random.Generator
) -> Forest:
    shape = num_trees, _LEAVES
    forest = Forest(np.zeros(shape, int), np.full(shape, np.inf), np.zeros(shape))

    def split_node(tree: int, node: int, depth: int, points: np.ndarray) -> None:
        low = points.min(axis=0, initial=np.inf)
        high = points.max(axis=0, initial=-np.inf)
        splittable_features = np.flatnonzero(low < high)
        if depth == _HEIGHT or not len(splittable_features):
            forest.path_lengths[tree, (node << _HEIGHT - depth) - _LEAVES] = depth
            return
        forest.features[tree, node] = feature = rng.choice(splittable_features)
        forest.cuts[tree, node] = threshold = rng.uniform(low[feature], high[feature])
        right_mask = points[:, feature] > threshold
        split_node(tree, 2 * node, depth + 1, points[~right_mask])
        split_node(tree, 2 * node + 1, depth + 1, points[right_mask])

    for tree in range(num_trees):
        split_node(tree, 1, 0, rng.choice(sample, subsample_size, replace=False))
    return forest


def _average_path_length(num_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of random splits needed to isolate one of ``num_rows`` rows."""
    sizes = np.arange(1, ROWS_PER_TREE + 1)
    return np.interp(num_rows, sizes, 2 * np.cumsum(1 / sizes) - 2)


def _count_leaves(batch: pa.RecordBatch, forest: Forest) -> dict:
    counts = np.bincount(forest.leaves(to_matrix(batch["features"])).ravel())
    return {"leaf": np.flatnonzero(counts), "count": counts[counts > 0]}
