"""Array-based decision trees, vectorized to process all trees of a forest one level at a time."""

import math

import numpy as np
from numpy.random import Generator

# Number of values processed per batch, which bounds a task's working memory.
_BLOCK_SIZE = 1 << 17


def sum_leaf_shares(
    inputs: np.ndarray,
    roots: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
    share: np.ndarray,
) -> np.ndarray:
    """Traverse every tree for each row of ``inputs`` and sum the leaves' ``share`` values, in tree order.

    The node arrays cover the whole forest. Leaves have feature -1; ``children`` is indexed by (node, left or right).
    """
    totals = [np.empty(0)]
    batch_size = max(1, _BLOCK_SIZE // len(roots))
    for start in range(0, len(inputs), batch_size):
        rows = inputs[start : start + batch_size]
        current_nodes = np.tile(roots, len(rows))
        active = np.flatnonzero(feature[current_nodes] >= 0)
        for _ in range(len(feature) + 1):
            if not len(active):
                break
            node = current_nodes[active]
            goes_right = rows[active // len(roots), feature[node]] > threshold[node]
            current_nodes[active] = node = children.ravel()[2 * node + goes_right]
            active = active[feature[node] >= 0]
        else:
            raise ValueError("the model's nodes form a cycle")
        totals.append(share[current_nodes].reshape(len(rows), -1).cumsum(axis=1)[:, -1])
    return np.concatenate(totals)


def quantile_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return the upper edges of each column's equal-frequency bins, excluding the last bin."""
    return np.sort(values, axis=0)[np.arange(1, num_bins) * len(values) // num_bins].T


def assign_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.searchsorted(*pair) for pair in zip(edges, values.T)], axis=1
    ).astype(np.uint8)


def _find_best_splits(
    bins: np.ndarray,
    row: np.ndarray,
    node: np.ndarray,
    weights: np.ndarray,
    rng: Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's best feature from a random subset (-1 if none has any gain) and its inclusive left threshold.

    ``weights`` holds each row's bootstrap count, and the same counts restricted to class 1.
    """
    num_nodes = node.max() + 1
    num_bins = int(bins.max()) + 1
    num_features = bins.shape[1]
    shuffled_features = rng.random((num_nodes, num_features), np.float32).argsort(
        axis=1
    )
    candidates = shuffled_features[:, : math.ceil(math.sqrt(num_features))].T.copy()
    histogram = np.empty((num_bins, 2, *candidates.shape), np.float32)
    row_offsets = row * num_features
    for candidate_idx, feature in enumerate(candidates):
        flat_idx = bins.take(row_offsets + feature.take(node)) * num_nodes + node
        for weight_idx, weight in enumerate(weights):
            histogram[:, weight_idx, candidate_idx] = np.bincount(
                flat_idx, weight, num_bins * num_nodes
            ).reshape(num_bins, -1)
    for bin_idx in range(1, num_bins):
        histogram[bin_idx] += histogram[bin_idx - 1]
    left_count = histogram[:, 0]
    left_positives = histogram[:, 1]
    right_count = left_count[-1] - left_count
    # This is the decrease in Gini impurity, up to a constant factor per node.
    gain = (
        left_positives * left_count[-1] - left_positives[-1] * left_count
    ) ** 2 / np.maximum(left_count * right_count, 1)
    threshold, candidate_idx = np.divmod(
        gain.reshape(-1, num_nodes).argmax(axis=0), len(candidates)
    )
    node_ids = np.arange(num_nodes)
    return (
        np.where(
            gain[threshold, candidate_idx, node_ids] > 0,
            candidates[candidate_idx, node_ids],
            -1,
        ),
        threshold,
    )


def _filter_rows_by_node(
    node_mask: np.ndarray, node: np.ndarray, row: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Keep the sampled rows whose node is selected by ``node_mask``."""
    indices = np.flatnonzero(node_mask.take(node))
    return node.take(indices), row.take(indices), weights.take(indices, axis=1)


def grow_forest(
    bins: np.ndarray, labels: np.ndarray, num_trees: int, max_depth: int, rng: Generator
) -> tuple[np.ndarray, ...]:
    """Fit unpruned Gini trees on bootstrap samples. Return the arrays ``sum_leaf_shares`` needs to score binned rows."""
    bins, roots, levels, num_nodes = np.ascontiguousarray(bins), [], [], 0
    batch_size = max(1, _BLOCK_SIZE // len(bins))
    for start in range(0, num_trees, batch_size):
        samples = rng.integers(
            len(bins), size=(min(batch_size, num_trees - start), len(bins))
        )
        bootstrap_counts = np.stack(
            [np.bincount(sample, minlength=len(bins)) for sample in samples]
        )
        node, row = np.nonzero(bootstrap_counts)
        weights = np.stack(
            [bootstrap_counts[node, row], bootstrap_counts[node, row] * labels[row]]
        ).astype(float)
        roots.append(num_nodes + np.arange(len(bootstrap_counts)))
        for depth in range(max_depth + 1):
            counts, positives = (np.bincount(node, weight) for weight in weights)
            feature = np.full(len(counts), -1, np.int32)
            threshold = np.zeros(len(counts), np.uint8)
            is_splittable = (positives > 0) & (positives < counts) & (depth < max_depth)
            node, row, weights = _filter_rows_by_node(is_splittable, node, row, weights)
            if len(row):
                splittable_idx = (np.cumsum(is_splittable) - 1).take(node)
                feature[is_splittable], threshold[is_splittable] = _find_best_splits(
                    bins, row, splittable_idx, weights, rng
                )
            if (feature[is_splittable] < 0).any():
                node, row, weights = _filter_rows_by_node(
                    feature >= 0, node, row, weights
                )
            num_nodes += len(counts)
            left_child = 2 * (np.cumsum(feature >= 0) - 1)
            children = (num_nodes + left_child[:, None] + (0, 1)).astype(np.int32)
            levels.append(
                (feature, threshold, children, (positives / counts).astype(np.float32))
            )
            if not len(row):
                break
            node = left_child.take(node) + (
                bins[row, feature.take(node)] > threshold.take(node)
            )
    return np.concatenate(roots), *map(np.concatenate, zip(*levels))
