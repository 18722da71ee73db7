"""Prefix tree (trie) that each Jaccard join task builds over a block of sets and probes for similar pairs."""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tillroll.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    lookup_indices,
)

# Pruning bounds are checked after each edge, so long non-branching paths are split into several edges.
_EDGE_TOKENS = 64
_MEMBERSHIP_CELLS = 1 << 24
_MAX_PROBES = 2048


class OrderedSets:
    """Sets as globally ordered tokens. Each token represents `weight` shingles; `size` includes unshared shingles."""

    def __init__(self, rows: pa.Table):
        self.ids = rows["id"].to_numpy()
        self.sizes = rows["size"].to_numpy()
        self.tokens, self.offsets = from_lists(rows["tokens"])
        remaining, _ = from_lists(rows["remaining"])
        self.after = np.roll(remaining, -1)
        self.after[self.offsets[1:] - 1] = 0
        self.weights = (remaining - self.after).astype(np.float64)


@dataclass
class _Node:
    edge: slice
    smallest: int = 0
    slack: int = 0
    ending: list[int] = field(default_factory=list)
    children: list["_Node"] = field(default_factory=list)


class PrefixTree:
    """Trie in which sets with a common prefix share a path, so its overlap with a probe is computed only once.

    For a threshold p/q, sets of sizes a and b match if (p + q) * overlap >= p * (a + b).
    With `each_pair_once`, a probe only matches indexed sets that sort before it by (size, id).
    """

    def __init__(self, rows: pa.Table, threshold: Fraction, each_pair_once: bool):
        self._sets = OrderedSets(rows)
        self._any_order = not each_pair_once
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._alphabet, self._letters = np.unique(
            self._sets.tokens, return_inverse=True
        )
        self._root = _Node(slice(0))
        stack = [(self._root, range(len(rows)), 0)]
        while stack:
            stack.extend(self._branch(*stack.pop()))

    def _branch(
        self, node: _Node, members: list[int], depth: int
    ) -> Iterator[tuple[_Node, list[int], int]]:
        sets, branches = self._sets, defaultdict(list)
        for member in members:
            pos = sets.offsets[member] + depth
            (
                branches[self._letters[pos]]
                if pos < sets.offsets[member + 1]
                else node.ending
            ).append(member)
        for branch in branches.values():
            starts = sets.offsets[branch] + depth
            sizes = sets.sizes[branch]
            max_length = min(_EDGE_TOKENS, (sets.offsets[1:][branch] - starts).min())
            paths = self._letters[starts[:, None] + np.arange(max_length)]
            length = np.append((paths == paths[0]).all(axis=0), False).argmin()
            slack = (
                self._per_overlap * sets.after[starts + length - 1]
                - self._per_size * sizes
            ).max()
            node.children.append(
                _Node(slice(starts[0], starts[0] + length), sizes.min(), slack)
            )
            yield node.children[-1], branch, depth + length

    def links(self, probes: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the (indexed set, probe) row indices of the pairs that meet the threshold."""
        batch_size = int(
            np.clip(_MEMBERSHIP_CELLS // len(self._alphabet), 1, _MAX_PROBES)
        )
        for offset in range(0, len(probes), batch_size):
            if matches := dict(
                self._traverse(OrderedSets(probes.slice(offset, batch_size)))
            ):
                probe_rows = list(matches.values())
                yield np.repeat(
                    list(matches), list(map(len, probe_rows))
                ), offset + np.concatenate(probe_rows)

    def _traverse(self, probes: OrderedSets) -> Iterator[tuple[int, np.ndarray]]:
        """Traverse with all probes at once, pruning a probe when either side has too few shingles left to match."""
        sets = self._sets
        n_probes = len(probes.ids)
        vocab_size = len(self._alphabet)
        codes = lookup_indices(probes.tokens, self._alphabet)
        in_vocab = codes >= 0
        probe_rows = offsets_to_row_indices(probes.offsets)[in_vocab]
        codes = codes[in_vocab]
        membership = np.zeros((vocab_size, n_probes), bool)
        membership[codes, probe_rows] = True
        keys = probe_rows * vocab_size + codes
        cum_weights = lengths_to_offsets(probes.weights[in_vocab])
        end_weights = cum_weights[
            np.searchsorted(probe_rows, np.arange(n_probes), "right")
        ]

        stack = [
            (child, np.arange(n_probes), np.zeros(n_probes))
            for child in self._root.children
        ]
        while stack:
            node, active, overlap = stack.pop()
            edge = self._letters[node.edge]
            overlap = overlap + sets.weights[node.edge] @ membership[edge].take(
                active, axis=1
            )
            can_match = (
                self._per_overlap * overlap + node.slack
                >= self._per_size * probes.sizes[active]
            )
            active, overlap, sizes = (
                active[can_match],
                overlap[can_match],
                probes.sizes[active[can_match]],
            )
            remaining = (
                end_weights[active]
                - cum_weights[
                    keys.searchsorted(active * vocab_size + edge[-1], "right")
                ]
            )
            can_match = self._linked(overlap + remaining, sizes + node.smallest)
            can_match &= self._any_order | (sizes >= node.smallest)
            if not can_match.any():
                continue
            active, overlap, sizes = (
                active[can_match],
                overlap[can_match],
                sizes[can_match],
            )
            for member in node.ending:
                size = sets.sizes[member]
                sorts_after = (sizes > size) | (
                    (sizes == size) & (probes.ids[active] > sets.ids[member])
                )
                yield member, active[
                    (self._any_order | sorts_after)
                    & self._linked(overlap, sizes + size)
                ]
            stack.extend((child, active, overlap) for child in node.children)

    def _linked(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return self._per_overlap * overlap >= self._per_size * size_sum
