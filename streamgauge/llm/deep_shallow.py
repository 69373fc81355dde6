"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), for the suffixes of one bucket.

Multikey quicksort orders most suffixes by their first few bytes. It is slow on long common
prefixes, so each group that is still tied at a shallow depth is sorted with a blind trie instead.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from streamgauge.llm.arrays import (
    sliding_8_byte_view,
    lengths_to_offsets,
    sequence_indices,
    concat_ranges,
)

# Each sort key packs seven data bytes; the eighth byte counts how many are within the string.
_KEY_BYTES = 7
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * size) for size in range(8)], np.uint64
)

SHALLOW_DEPTH = 4 * _KEY_BYTES


class _TrieNode(NamedTuple):
    """A trie node: the depth at which its strings differ, and a subtree per byte at that depth."""

    depth: int
    children: dict[bytes, _TrieNode | list[int]]


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and longest common prefix (LCP) array of the ``data[start:end]`` strings.

    Each LCP entry is the length of the prefix shared with the previous string in sorted order.
    """
    order, tied_groups = _multikey_quicksort(data, starts, ends)
    lcp = _shallow_prefixes(data, starts[order], ends[order])
    raw = data.tobytes()
    for group in tied_groups:
        members = order[group]
        bounds = zip(starts[members].tolist(), ends[members].tolist())
        group_order, lcp[group.start + 1 : group.stop] = blind_sort(
            [raw[a:b] for a, b in bounds]
        )
        order[group] = members[group_order]
    return order, lcp


def _multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, list[slice]]:
    """Return the sort order by the first ``SHALLOW_DEPTH`` bytes, and the slices that remain tied.

    Each pass does a three-way partition of all unsorted groups. Only the partition equal to the
    pivot advances in depth.
    """
    packed_bytes = sliding_8_byte_view(data, ">u8")
    order, tied_groups = np.arange(len(starts)), []
    low = np.array([0])
    size = np.array([len(starts)])
    depth = np.array([0])
    while True:
        needs_deep_sort = (size > 1) & (depth >= SHALLOW_DEPTH)
        tied_groups += map(
            slice, low[needs_deep_sort].tolist(), (low + size)[needs_deep_sort].tolist()
        )
        is_active = (size > 1) & ~needs_deep_sort
        if not is_active.any():
            return order, tied_groups
        low = low[is_active]
        size = size[is_active]
        depth = depth[is_active]

        slots = concat_ranges(low, size)
        group = sequence_indices(size)
        members = order[slots]
        position = np.minimum(starts[members] + depth[group], ends[members])
        key_lengths = np.minimum(ends[members] - position, _KEY_BYTES)
        keys = packed_bytes[position] & _KEY_MASKS[key_lengths] | key_lengths.astype(
            np.uint64
        )

        offsets = lengths_to_offsets(size)[:-1]
        pivot = np.sort(
            keys[np.stack([offsets, offsets + size // 2, offsets + size - 1])], axis=0
        )[1][group]
        partition_ids = 3 * group + (keys >= pivot) + (keys > pivot)
        order[slots] = members[np.argsort(partition_ids, kind="stable")]

        partition_sizes = np.bincount(partition_ids, minlength=3 * len(size)).reshape(
            -1, 3
        )
        low = (low[:, None] + partition_sizes.cumsum(axis=1) - partition_sizes).ravel()
        size = partition_sizes.ravel()
        depth = (depth[:, None] + [0, _KEY_BYTES, 0]).ravel()


def _shallow_prefixes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    padded = np.append(data, np.zeros(SHALLOW_DEPTH, np.uint8))
    prefixes = sliding_window_view(padded, SHALLOW_DEPTH)[starts]
    lengths = ends - starts
    match_lengths = np.logical_and.accumulate(
        prefixes[1:] == prefixes[:-1], axis=1
    ).sum(axis=1)
    lcp = np.zeros(len(starts), np.int64)
    lcp[1:] = np.minimum(match_lengths, np.minimum(lengths[1:], lengths[:-1]))
    return lcp


def blind_sort(strings: Sequence[bytes]) -> tuple[list[int], list[int]]:
    """Return the sort order of the strings, and the common prefix length of each adjacent pair.

    Insertion traverses the trie using only the bytes at branching nodes. A single comparison with
    the resulting leaf then gives the branch point, regardless of how long the common prefixes are.
    """
    trie: dict[bytes, _TrieNode | list[int]] = {b"": [0]}
    for index, string in enumerate(strings[1:], 1):
        node = trie[b""]
        while isinstance(node, _TrieNode):
            depth, children = node
            node = children.get(string[depth : depth + 1]) or next(
                iter(children.values())
            )
        nearest = strings[node[0]]
        if nearest == string:
            node.append(index)
            continue

        depth = _common_prefix_length(string, nearest)
        siblings = trie
        byte = b""
        while isinstance(node := siblings[byte], _TrieNode) and node.depth < depth:
            siblings = node.children
            byte = string[node.depth : node.depth + 1]
        if not isinstance(node, _TrieNode) or node.depth > depth:
            node = siblings[byte] = _TrieNode(depth, {nearest[depth : depth + 1]: node})
        node.children[string[depth : depth + 1]] = [index]

    order, lcp = zip(*_leaves(trie[b""], strings))
    return list(order), list(lcp[1:])


def _leaves(
    root: _TrieNode | list[int], strings: Sequence[bytes]
) -> Iterator[tuple[int, int]]:
    stack = [(root, 0)]
    while stack:
        node, lcp = stack.pop()
        if isinstance(node, _TrieNode):
            *rest, first = sorted(node.children, reverse=True)
            stack += [(node.children[byte], node.depth) for byte in rest]
            stack.append((node.children[first], lcp))
        else:
            for index in node:
                yield index, lcp
                lcp = len(strings[index])


def _common_prefix_length(left: bytes, right: bytes) -> int:
    size = min(len(left), len(right))
    difference = int.from_bytes(left[:size], "big") ^ int.from_bytes(
        right[:size], "big"
    )
    return size - (difference.bit_length() + 7) // 8
