"""Find Jaccard-similar pairs of sets and their connected components by dual traversal of signature trees."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from grainline.llm.kernels.words import counts_to_offsets

# Maximum bitmap width per token of an average set. Shared tokens only collide when they outnumber the bits.
BITS_PER_TOKEN = 16


@dataclass
class SignatureNode:
    """Signature of one set, or of all sets in a subtree. The bitmap only covers tokens found in multiple sets."""

    bitmap: int
    min_size: int
    max_size: int
    max_shared: int
    max_collisions: int
    first: int
    count: int = 1
    children: tuple = ()
    connected: bool = True


def build_tree(leaves: Sequence[SignatureNode]) -> SignatureNode:
    if len(leaves) == 1:
        return leaves[0]
    left = build_tree(leaves[: len(leaves) // 2])
    right = build_tree(leaves[len(leaves) // 2 :])
    return SignatureNode(
        bitmap=left.bitmap | right.bitmap,
        min_size=min(left.min_size, right.min_size),
        max_size=max(left.max_size, right.max_size),
        max_shared=max(left.max_shared, right.max_shared),
        max_collisions=max(left.max_collisions, right.max_collisions),
        first=left.first,
        count=len(leaves),
        children=(left, right),
        connected=False,
    )


def build_signatures(sets: Sequence[np.ndarray]) -> list[SignatureNode]:
    """Build one leaf per set. Sets with the fewest unshared tokens sort first, since they match the most sets."""
    offsets = counts_to_offsets([len(tokens) for tokens in sets])
    _, token_ids, token_counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = token_counts > 1
    num_bits = max(1, min(is_shared.sum(), BITS_PER_TOKEN * offsets[-1] // len(sets)))
    token_to_bit = np.cumsum(is_shared) % num_bits
    leaves = []
    for index, tokens in enumerate(np.split(token_ids, offsets[1:-1])):
        shared = tokens[is_shared[tokens]]
        bits = np.zeros(num_bits, bool)
        bits[token_to_bit[shared]] = True
        bitmap = int.from_bytes(np.packbits(bits).tobytes())
        leaves.append(
            SignatureNode(
                bitmap,
                len(tokens),
                len(tokens),
                len(shared),
                len(shared) - bitmap.bit_count(),
                index,
            )
        )
    return sorted(
        leaves, key=lambda leaf: (leaf.max_size - leaf.max_shared, leaf.bitmap)
    )


def may_link(one: SignatureNode, other: SignatureNode, percent: int) -> bool:
    """Return False only if no set under ``one`` can be at least ``percent`` similar to any set under ``other``."""
    if 100 * min(one.max_size, other.max_size) < percent * max(
        one.min_size, other.min_size
    ):
        return False
    bitmap_bound = (one.bitmap & other.bitmap).bit_count() + min(
        one.max_collisions, other.max_collisions
    )
    max_overlap = min(bitmap_bound, one.max_shared, other.max_shared)
    return 100 * max_overlap >= percent * (one.min_size + other.min_size - max_overlap)


def find_similar_pairs(
    sets: Sequence[np.ndarray],
    is_probe: Sequence[bool],
    percent: int,
    should_skip: Callable[
        [SignatureNode, SignatureNode], bool
    ] = lambda one, other: False,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield both indices, the intersection size and the union size of each pair at least ``percent`` similar.

    If some sets are probes, they are compared with the non-probe sets; otherwise this is a self-join. A node pair
    is pruned if it cannot reach the threshold, or if ``should_skip`` returns True at the time it is visited.
    """
    leaves = build_signatures(sets)
    sides = (
        [leaf for leaf in leaves if is_probe[leaf.first] == side]
        for side in (False, True)
    )
    trees = [build_tree(side) for side in sides if side]
    stack = [(trees[0], trees[-1])]
    while stack:
        one, other = stack.pop()
        if not may_link(one, other, percent) or should_skip(one, other):
            continue
        if one is other:
            stack += reversed([*combinations_with_replacement(one.children, 2)])
        elif one.count > other.count:
            stack += [(child, other) for child in reversed(one.children)]
        elif other.children:
            stack += [(one, child) for child in reversed(other.children)]
        else:
            overlap = len(
                np.intersect1d(sets[one.first], sets[other.first], assume_unique=True)
            )
            union = one.max_size + other.max_size - overlap
            if 100 * overlap >= percent * union:
                yield one.first, other.first, overlap, union


def all_links(
    sets: Sequence[np.ndarray],
    labels: Sequence[int],
    is_probe: Sequence[bool],
    percent: int,
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(larger label, smaller label, intersection size, union size)`` for each similar pair."""
    for left, right, overlap, union in find_similar_pairs(sets, is_probe, percent):
        yield max(labels[left], labels[right]), min(
            labels[left], labels[right]
        ), overlap, union


def spanning_links(
    sets: Sequence[np.ndarray],
    labels: Sequence[int],
    is_probe: Sequence[bool],
    percent: int,
) -> list[tuple[int, int]]:
    """Pair each non-root label with the smallest label in its connected component, using union-find.

    Sets with equal labels are treated as already connected. Node pairs within one component are skipped, so a
    cluster of near-duplicates takes roughly linear time.
    """
    parents = {label: label for label in labels}

    def find_root(label: int) -> int:
        while (parent := parents[label]) != label:
            parents[label] = parents[parent]
            label = parent
        return label

    def in_same_component(one: SignatureNode, other: SignatureNode) -> bool:
        return (
            find_root(labels[one.first]) == find_root(labels[other.first])
            and is_connected(one)
            and is_connected(other)
        )

    def is_connected(node: SignatureNode) -> bool:
        node.connected = node.connected or in_same_component(*node.children)
        return node.connected

    for left, right, _, _ in find_similar_pairs(
        sets, is_probe, percent, in_same_component
    ):
        min_root, max_root = sorted((find_root(labels[left]), find_root(labels[right])))
        parents[max_root] = min_root
    return [(label, find_root(label)) for label in parents if find_root(label) != label]
