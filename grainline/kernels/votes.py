"""Bit-parallel majority voting of forests over binned rows.

Sets of rows are stored as bitsets, so one operation evaluates a node for 64 rows. Trees are evaluated bottom-up: a
node's bitset marks the rows for which it votes 1, taken from its right child for rows that go right and from its
left child otherwise. All bitsets share one table: the empty set, the full set, both sides of every possible split,
and then the node bitsets.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from grainline.kernels.trees import sum_leaf_shares

# Rows (a multiple of 64) and leaves per block, sized so that their bitsets stay in the CPU cache.
_ROW_BLOCK_SIZE = 2048
_LEAF_BLOCK_SIZE = 4096
_NO_ROWS, _ALL_ROWS = 0, 1


class _TreeLevel(NamedTuple):
    """Nodes at one depth, ordered as AND nodes (one child is empty), mux nodes, then OR nodes (one child is full).

    ``sources`` holds bitset table indices: one side of each node's split, one child of each node, and the other
    child of each mux node. ``forks`` is the slice of mux nodes.
    """

    sources: np.ndarray
    size: int
    forks: slice


class _TreeBatch(NamedTuple):
    """A batch of trees: their levels in bottom-up order, and the table indices of their root bitsets."""

    levels: list[_TreeLevel]
    roots: np.ndarray


def _fill_split_bitsets(sets: np.ndarray, bins: np.ndarray, num_bins: int) -> None:
    """Write the empty and full bitsets, then for each feature and bin the rows above that bin and their complement."""
    columns = np.zeros((bins.shape[1], _ROW_BLOCK_SIZE), bins.dtype)
    columns[:, : len(bins)] = bins.T
    sets[_NO_ROWS] = 0
    for bin_idx in range(num_bins):
        sets[2 * (1 + bin_idx) :: 2 * num_bins] = np.packbits(
            columns > bin_idx, axis=1
        ).view(np.uint64)
    sets[1::2] = ~sets[::2]


def _iter_tree_batches(
    leaf_mask: np.ndarray, forest: Sequence[np.ndarray], num_bins: int, node_offset: int
) -> Iterator[_TreeBatch]:
    """Yield, per batch of trees, a plan that derives the rows reaching ``leaf_mask`` leaves from the split bitsets."""
    all_roots, feature, threshold, children, _ = forest
    slots = np.where(leaf_mask, _ALL_ROWS, _NO_ROWS)
    batch_size = max(
        1,
        _LEAF_BLOCK_SIZE
        * len(all_roots)
        // max(1, np.count_nonzero(leaf_mask & (feature < 0))),
    )
    for start in range(0, len(all_roots), batch_size):
        nodes = roots = all_roots[start : start + batch_size]
        by_depth, levels, next_slot = [], [], node_offset
        while len(nodes := nodes.compress(feature.take(nodes) >= 0)):
            child_nodes = children.take(nodes, axis=0).ravel()
            by_depth.append((nodes, child_nodes))
            nodes = child_nodes
        for nodes, child_nodes in reversed(by_depth):
            left = slots.take(child_nodes[::2])
            right = slots.take(child_nodes[1::2])
            right_split = 2 * (
                1 + feature.take(nodes) * num_bins + threshold.take(nodes)
            )
            sibling = np.minimum(left, right)
            child = np.maximum(left, right)
            # Pick the side of the split that leads to the child, or to its sibling if the sibling's bitset is full.
            side = right_split + ((left > right) ^ (sibling == _ALL_ROWS))
            slots[nodes] = np.where(left == right, left, side)
            needs_slot = (left != right) & (child > _ALL_ROWS)
            op_masks = sibling == _NO_ROWS, sibling > _ALL_ROWS, sibling == _ALL_ROWS
            and_nodes, mux_nodes, or_nodes = (
                np.flatnonzero(needs_slot & mask) for mask in op_masks
            )
            if len(new_nodes := np.concatenate([and_nodes, mux_nodes, or_nodes])):
                slots[nodes.take(new_nodes)] = next_slot + np.arange(len(new_nodes))
                next_slot += len(new_nodes)
                sources = np.concatenate(
                    [
                        side.take(new_nodes),
                        child.take(new_nodes),
                        sibling.take(mux_nodes),
                    ]
                )
                levels.append(
                    _TreeLevel(
                        sources,
                        len(new_nodes),
                        slice(len(and_nodes), len(and_nodes) + len(mux_nodes)),
                    )
                )
        yield _TreeBatch(levels, slots.take(roots))


def _count_tree_votes(
    sets: np.ndarray, node_offset: int, forest: Sequence[_TreeBatch]
) -> np.ndarray:
    """Count, for each row, the trees in which it reaches a selected leaf."""
    root_bitsets = []
    for levels, roots in forest:
        next_slot = node_offset
        for sources, size, mux_slice in levels:
            operands = sets.take(sources, axis=0)
            output = sets[next_slot : next_slot + size]
            side = operands[:size]
            child = operands[size : 2 * size]
            sibling = operands[2 * size :]
            np.bitwise_xor(mux_bits := child[mux_slice], sibling, mux_bits)
            np.bitwise_and(
                side[: mux_slice.stop],
                child[: mux_slice.stop],
                output[: mux_slice.stop],
            )
            np.bitwise_xor(mux_bits := output[mux_slice], sibling, mux_bits)
            np.bitwise_or(
                side[mux_slice.stop :],
                child[mux_slice.stop :],
                output[mux_slice.stop :],
            )
            next_slot += size
        root_bitsets.append(sets.take(roots, axis=0))
    bits = np.unpackbits(np.concatenate(root_bitsets).view(np.uint8), axis=1)
    return bits.sum(axis=0, dtype=np.min_scalar_type(len(bits))).astype(int)


def majority_votes(
    bins: np.ndarray, forests: Sequence[Sequence[np.ndarray]]
) -> np.ndarray:
    """Return, for each forest and row, whether ``sum_leaf_shares`` exceeds half the number of trees.

    Pure leaves are counted with bitsets. A row needs a full traversal only if its mixed leaves could change the vote.
    """
    num_bins = 1 + max(int(threshold.max()) for _, _, threshold, _, _ in forests)
    node_offset = 2 * (1 + bins.shape[1] * num_bins)
    pure_plans = [
        list(_iter_tree_batches(forest[-1] == 1, forest, num_bins, node_offset))
        for forest in forests
    ]
    mixed_plans = [
        list(
            _iter_tree_batches(
                (0 < forest[-1]) & (forest[-1] < 1), forest, num_bins, node_offset
            )
        )
        for forest in forests
    ]
    max_nodes = max(
        sum(level.size for level in batch.levels)
        for forest in pure_plans + mixed_plans
        for batch in forest
    )
    sets = np.empty((node_offset + max_nodes, _ROW_BLOCK_SIZE // 64), np.uint64)
    votes, majority_possible = np.empty((2, len(forests), len(bins)), bool)
    for start in range(0, len(bins), _ROW_BLOCK_SIZE):
        rows = slice(start, start + _ROW_BLOCK_SIZE)
        _fill_split_bitsets(sets[:node_offset], bins[rows], num_bins)
        for forest_idx, (roots, *_) in enumerate(forests):
            n_pure, n_mixed = (
                _count_tree_votes(sets, node_offset, plans[forest_idx])[
                    : len(bins) - start
                ]
                for plans in (pure_plans, mixed_plans)
            )
            votes[forest_idx, rows], majority_possible[forest_idx, rows] = (
                2 * n_pure > len(roots),
                2 * (n_pure + n_mixed) > len(roots),
            )
    for forest_votes, is_undecided, (roots, *node_arrays) in zip(
        votes, majority_possible & ~votes, forests
    ):
        forest_votes[is_undecided] = 2 * sum_leaf_shares(
            bins[is_undecided], roots, *node_arrays
        ) > len(roots)
    return votes
