"""Best-fit-decreasing bin packing within a single task."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class _Node(NamedTuple):
    """A node in an AVL tree of bins, keyed by (remaining capacity, bin index)."""

    left: _Node | None
    key: tuple[int, int]
    right: _Node | None
    height: int


def best_fit_decreasing(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Return each item's zero-based bin index, placing items largest first in the tightest fit.

    An item larger than ``capacity`` gets its own bin. Ties go to the lower item and bin index.
    """
    assignments = np.empty(len(sizes), np.int64)
    order = np.argsort(-sizes, kind="stable")
    tree, num_bins = None, 0
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        best_bin, tree = _pop_ceiling(tree, size)
        if best_bin is None:
            best_bin = (capacity, num_bins)
            num_bins = num_bins + 1
        remaining, bin_index = best_bin
        assignments[item] = bin_index
        if remaining >= size:
            tree = _insert(tree, (remaining - size, bin_index))
    return assignments


def fill_evenly(sizes: np.ndarray, bins: int) -> np.ndarray:
    """Pack items into at most ``bins`` bins, using about the smallest capacity best fit allows.

    Uses the capacity search from Coffman, Garey and Johnson's MULTIFIT (1978). The search starts
    at the mean bin load, excluding oversized items and their bins, and converges to within 0.01%.
    """
    remaining_size, free_bins = int(sizes.sum()), bins
    for size in np.sort(sizes)[::-1][: bins - 1].tolist():
        if size * free_bins > remaining_size:
            remaining_size = remaining_size - size
            free_bins = free_bins - 1
    lower_bound = max(1, -(-remaining_size // free_bins)) - 1
    step = tolerance = max(1, lower_bound // 10_000)
    while (packing := best_fit_decreasing(sizes, lower_bound + step)).max(
        initial=0
    ) >= bins:
        lower_bound, step = lower_bound + step, 2 * step
    while step > tolerance:
        step //= 2
        if (candidate := best_fit_decreasing(sizes, lower_bound + step)).max() < bins:
            packing = candidate
        else:
            lower_bound += step
    return packing


def _insert(tree: _Node | None, key: tuple[int, int]) -> _Node:
    if tree is None:
        return _make_node(None, key, None)
    if key < tree.key:
        return _rebalance(_insert(tree.left, key), tree.key, tree.right)
    return _rebalance(tree.left, tree.key, _insert(tree.right, key))


def _pop_ceiling(
    tree: _Node | None, size: int
) -> tuple[tuple[int, int] | None, _Node | None]:
    """Return the smallest key with capacity for ``size`` (or None) and the tree without it."""
    if tree is None:
        return None, None
    if tree.key[0] < size:
        found, right = _pop_ceiling(tree.right, size)
        return found, _rebalance(tree.left, tree.key, right) if found else tree
    found, left = _pop_ceiling(tree.left, size)
    if found:
        return found, _rebalance(left, tree.key, tree.right)
    successor, right = _pop_ceiling(tree.right, size)
    return tree.key, _rebalance(left, successor, right) if successor else left


def _rebalance(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    """Join subtrees whose heights differ by at most two, rotating to restore AVL balance."""
    if _height(left) > _height(right) + 1:
        outer, child_key, inner, _ = left
        if _height(outer) >= _height(inner):
            return _make_node(outer, child_key, _make_node(inner, key, right))
        return _make_node(
            _make_node(outer, child_key, inner.left),
            inner.key,
            _make_node(inner.right, key, right),
        )
    if _height(right) > _height(left) + 1:
        inner, child_key, outer, _ = right
        if _height(outer) >= _height(inner):
            return _make_node(_make_node(left, key, inner), child_key, outer)
        return _make_node(
            _make_node(left, key, inner.left),
            inner.key,
            _make_node(inner.right, child_key, outer),
        )
    return _make_node(left, key, right)


def _make_node(left: _Node | None, key: tuple[int, int], right: _Node | None) -> _Node:
    return _Node(left, key, right, 1 + max(_height(left), _height(right)))


def _height(tree: _Node | None) -> int:
    return tree.height if tree else 0
