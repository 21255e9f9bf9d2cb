"""Compute Lyndon arrays with Baier's grouping and use them to find runs (maximal repetitions).

The first phase of Baier's suffix sorter groups the suffixes by their longest Lyndon prefix, so it
yields the Lyndon array without ever sorting them. Every run has a root that is such a prefix under
one of two opposite orders of the alphabet. See Baier, "Linear-time Suffix Sorting" (CPM 2016), and
Bannai et al., "The 'Runs' Theorem" (2017).

All functions take multiple texts concatenated into one array of integer symbols. A unique negative
separator must precede each text and follow the last one.
"""

from collections.abc import MutableSequence
from itertools import islice

import numpy as np

# Lists are faster to index than arrays, but use ten times the memory.
_MAX_LIST_SIZE = 1 << 18
_COMPARISON_BATCH_SIZE = 1 << 18


def find_runs(symbols: np.ndarray, min_repeats: int, min_length: int) -> np.ndarray:
    """Return the runs as sorted rows of ``(start, period, length)``.

    A run is a substring that cannot be extended without changing its smallest period. Only runs
    with at least ``min_length`` symbols and ``min_repeats`` periods (must be >= 2) are returned.
    """
    runs = []
    for is_reversed in (False, True):
        ends, groups = lyndon_array(symbols, is_reversed)
        roots = np.flatnonzero(symbols >= 0)
        root_ends = ends[roots]
        # Equal Lyndon words share a group. Only extend the first of any consecutive repeats.
        is_repeat = np.zeros(len(symbols), bool)
        is_repeat[
            root_ends[(groups[roots] == groups[root_ends]) & (groups[roots] != 0)]
        ] = True
        roots = roots[(symbols[roots] == symbols[root_ends]) & ~is_repeat[roots]]
        root_ends = ends[roots].astype(np.int64)
        left_extensions = common_extensions(symbols, roots - 1, root_ends - 1, -1)
        periods = root_ends - roots
        lengths = (
            left_extensions + periods + common_extensions(symbols, roots, root_ends, 1)
        )
        is_run = lengths >= np.maximum(min_length, min_repeats * periods)
        runs.append(
            np.column_stack([roots - left_extensions, periods, lengths])[is_run]
        )
    return np.unique(np.concatenate(runs), axis=0)


def lyndon_array(
    symbols: np.ndarray, is_reversed: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end and group id of the longest Lyndon word starting at each position.

    Within a text, equal Lyndon words share a group. A word that occurs only once has group 0.
    """
    order, ranks, groups, group_starts = _groups_by_symbol(symbols, is_reversed)
    positions = np.arange(len(symbols), dtype=np.int32)
    to_sequence = np.ndarray.tolist if len(symbols) <= _MAX_LIST_SIZE else memoryview
    groups = to_sequence(groups)
    ends = to_sequence(positions + 1)
    _refine_groups(
        *map(to_sequence, (order, ranks, group_starts, positions - 1)), groups, ends
    )
    return np.asarray(ends, np.int32), np.asarray(groups, np.int32)


def common_extensions(
    symbols: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
    direction: int,
) -> np.ndarray:
    """Return the longest common extension of each position pair, forwards (1) or backwards (-1).

    The comparison window doubles on each pass, so the cost is proportional to the extension length.
    An extension always stops at a separator.
    """
    lengths = np.zeros(len(left_starts), np.int64)
    pending = np.arange(len(left_starts))
    window_size = 1
    while len(pending):
        offsets = direction * (lengths[pending, None] + np.arange(window_size))
        left = symbols.take(left_starts[pending, None] + offsets, mode="clip")
        right = symbols.take(right_starts[pending, None] + offsets, mode="clip")
        mismatches = left != right
        has_mismatch = mismatches.any(axis=1)
        lengths[pending] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        pending = pending[~has_mismatch]
        window_size = min(
            2 * window_size, _COMPARISON_BATCH_SIZE // (len(pending) + 1) + 1
        )
    return lengths


def _groups_by_symbol(symbols: np.ndarray, is_reversed: bool) -> list[np.ndarray]:
    """Build the initial state for ``_refine_groups``: one group per text and distinct symbol."""
    text_keys = np.cumsum(symbols < 0) << 32
    keys = text_keys + symbols if is_reversed else text_keys - symbols
    order = np.argsort(keys)
    order = order[symbols[order] >= 0]
    first_ranks = np.flatnonzero(np.diff(keys[order], prepend=0))
    sizes = np.diff(first_ranks, append=len(order))
    last_ranks = first_ranks + sizes - 1
    ranks, groups, group_starts = (np.zeros(len(symbols), np.int32) for _ in range(3))
    ranks[order] = np.arange(len(order))
    groups[order] = np.repeat(last_ranks * (sizes > 1), sizes)
    group_starts[last_ranks] = first_ranks
    return [order.astype(np.int32), ranks, groups, group_starts]


def _refine_groups(
    order: MutableSequence[int],
    ranks: MutableSequence[int],
    group_starts: MutableSequence[int],
    parents: MutableSequence[int],
    groups: MutableSequence[int],
    ends: MutableSequence[int],
) -> None:
    """Run the first phase of Baier's algorithm in place.

    A position's context is the Lyndon word from there to its entry in ``ends``, and a group holds
    equal contexts. ``order`` lists the positions by descending group and ``ranks`` is its inverse.
    A group's id is its last rank, and ``group_starts`` maps that id to its first rank.

    The lexicographically greatest unprocessed group is final. Each member is appended to its
    parent's context, which precedes it, and the parents move into new groups just ahead of their
    old ones.
    """
    pending = iter(order)
    for member in pending:
        if not (group := groups[member]):
            parent = parents[member]
            ends[parent] = end = ends[member]
            parents[end] = parent
            if old_group := groups[parent]:
                head = group_starts[old_group]
                rank = ranks[parent]
                order[rank] = displaced = order[head]
                (
                    order[head],
                    ranks[displaced],
                    groups[parent],
                    group_starts[old_group],
                ) = (parent, rank, 0, head + 1)
                if head + 1 == old_group:
                    groups[order[old_group]] = 0
            continue

        extended_contexts = {}
        for child in sorted((member, *islice(pending, group - group_starts[group]))):
            parent = parents[child]
            ends[parent] = end = ends[child]
            parents[end] = parent
            if old_group := groups[parent]:
                extended_contexts[parent] = (old_group, parent - end)
        if not extended_contexts:
            continue
        new_groups = {}
        for parent, context in extended_contexts.items():
            new_groups.setdefault(context, []).append(parent)
        # A parent extended by more members has the greater context, so it moves first.
        for (old_group, _), moved_parents in sorted(new_groups.items()):
            new_start = head = group_starts[old_group]
            new_group = head + len(moved_parents) - 1 if len(moved_parents) > 1 else 0
            for parent in moved_parents:
                rank = ranks[parent]
                order[rank] = displaced = order[head]
                order[head], ranks[displaced], groups[parent], ranks[parent] = (
                    parent,
                    rank,
                    new_group,
                    head,
                )
                head += 1
            group_starts[old_group], group_starts[new_group] = head, new_start
            if head == old_group:
                groups[order[old_group]] = 0
