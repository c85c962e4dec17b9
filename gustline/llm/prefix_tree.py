"""A trie of ordered sets with batched probing, used to search one tile of a Jaccard join.

Sets with a common prefix share a path, so their overlap with a probe along it is computed once.
A probe is pruned from a subtree as soon as either the probe or the subtree has too few remaining
elements to reach the similarity threshold. Subtrees with no active probes are skipped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np

# Maximum number of cells in the element-by-probe membership matrix.
_TABLE_CELLS = 1 << 25
_SHORTEST_CUT = 64


@dataclass(frozen=True)
class OrderedSet:
    """Element IDs in ascending order. `size` also counts elements unique to this set."""

    elements: np.ndarray
    size: int


@dataclass
class _Node:
    """A trie node with its incoming edge and pruning bounds for all sets passing through it."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending: list[int]
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """A path-compressed trie of non-empty sets whose elements are less than `universe_size`."""

    def __init__(self, sets: Sequence[OrderedSet], universe_size: int) -> None:
        self._sizes = np.array([ordered_set.size for ordered_set in sets], np.int64)
        self._universe = universe_size
        self._roots: list[_Node] = []
        if sets:
            self._build([ordered_set.elements for ordered_set in sets])

    def search(
        self, probes: Sequence[OrderedSet], threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (stored set index, probe indices, overlaps) for probes that meet the threshold."""
        batch_size = max(1, _TABLE_CELLS // self._universe)
        for offset in range(0, len(probes), batch_size):
            for set_id, probe_ids, overlaps in self._walk(
                probes[offset : offset + batch_size], threshold_percent
            ):
                yield set_id, probe_ids + offset, overlaps

    def _build(self, paths: list[np.ndarray]) -> None:
        order = np.array(
            sorted(range(len(paths)), key=lambda i: paths[i].astype(">u4").tobytes())
        )
        paths = [paths[i] for i in order]
        lengths = np.array([len(path) for path in paths])
        prefix_lengths = np.array(
            [_common_prefix_length(*pair) for pair in pairwise(paths)]
        )

        def iter_child_ranges(
            low: int, high: int, depth: int
        ) -> Iterator[tuple[int, int]]:
            split_points = (
                low + 1 + np.flatnonzero(prefix_lengths[low : high - 1] == depth)
            )
            return (
                bounds
                for bounds in pairwise([low, *split_points, high])
                if lengths[bounds[0]] > depth
            )

        stack = [
            (self._roots, 0, *bounds) for bounds in iter_child_ranges(0, len(paths), 0)
        ]
        while stack:
            siblings, start, low, high = stack.pop()
            # Split long edges so a probe that cannot match is pruned before the end of a set.
            max_depth = start + max(_SHORTEST_CUT, lengths[low] // 3 + 1)
            depth = int(
                prefix_lengths[low : high - 1].min(initial=min(lengths[low], max_depth))
            )
            subtree_ids = order[low:high]
            suffix_lengths = lengths[low:high] - depth
            terminal_ids = subtree_ids[suffix_lengths == 0].tolist()
            node = _Node(
                paths[low][start:depth],
                suffix_lengths.max(),
                self._sizes[subtree_ids].min(),
                terminal_ids,
            )
            siblings.append(node)
            stack.extend(
                (node.children, depth, *bounds)
                for bounds in iter_child_ranges(low, high, depth)
            )

    def _walk(
        self, probes: Sequence[OrderedSet], threshold_percent: int
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        probe_sizes = np.array([probe.size for probe in probes], np.int64)
        lengths = [len(probe.elements) for probe in probes]
        probe_ids = np.arange(len(probes))
        element_probe_ids = np.repeat(probe_ids, lengths)
        elements = np.concatenate([probe.elements for probe in probes])
        membership = np.zeros((self._universe, len(probes)), np.uint8)
        membership[elements, element_probe_ids] = 1
        sorted_keys = element_probe_ids * self._universe + elements
        end_offsets = np.cumsum(lengths)

        def meets_threshold(
            overlap: np.ndarray, active: np.ndarray, set_size: int
        ) -> np.ndarray:
            return (100 + threshold_percent) * overlap >= threshold_percent * (
                probe_sizes[active] + set_size
            )

        stack = [(root, probe_ids, np.zeros_like(probe_ids)) for root in self._roots]
        while stack:
            node, active, overlap = stack.pop()
            overlap = (
                overlap + membership[node.edge].sum(axis=0, dtype=np.int32)[active]
            )
            suffix_offsets = sorted_keys.searchsorted(
                active * self._universe + node.edge[-1], "right"
            )
            max_overlap = overlap + np.minimum(
                end_offsets[active] - suffix_offsets, node.longest_rest
            )
            is_candidate = meets_threshold(max_overlap, active, node.smallest_size)
            if not is_candidate.any():
                continue
            active, overlap = active[is_candidate], overlap[is_candidate]
            for set_id in node.ending:
                is_match = meets_threshold(overlap, active, self._sizes[set_id])
                yield set_id, active[is_match], overlap[is_match]
            stack.extend((child, active, overlap) for child in node.children)


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:length] != right[:length])
    return mismatches[0] if len(mismatches) else length
