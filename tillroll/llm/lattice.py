"""Lattice of all segmentations of words into vocabulary pieces, vectorized over a batch of words."""

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillroll.llm.arrays import from_binaries, row_sums, run_offsets

# This byte never occurs in valid UTF-8, so no piece can match across a word boundary.
_SEPARATOR = b"\xff"


class PieceTrie:
    """Byte-level trie of pieces; a space marks the start of a word. Node 0 is the root and the "no match" sentinel."""

    def __init__(self, pieces: Sequence[bytes]):
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(pieces)
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[[nodes[piece] for piece in pieces]] = np.arange(len(pieces))

        # Each node owns a slice of a flat transition table, spanning its smallest to its largest child byte.
        parents = np.array([nodes[prefix[:-1]] for prefix in prefixes[1:]])
        last_bytes = np.array([prefix[-1] for prefix in prefixes[1:]])
        min_byte = np.full(len(nodes), 255)
        max_byte = np.zeros(len(nodes), np.int64)
        np.minimum.at(min_byte, parents, last_bytes)
        np.maximum.at(max_byte, parents, last_bytes)
        widths = np.maximum(max_byte - min_byte + 1, 0)
        self._bases = np.cumsum(widths) - widths - min_byte
        self._children = np.zeros(widths.sum(), np.int32)
        self._children[self._bases[parents] + last_bytes] = np.arange(1, len(nodes))
        self._parents = np.append(-1, parents)
        self._values = np.append(0, last_bytes).astype(np.uint8)

    def follow(self, nodes: np.ndarray, next_bytes: np.ndarray) -> np.ndarray:
        children = self._children.take(self._bases[nodes] + next_bytes, mode="clip")
        return children * (
            (self._parents[children] == nodes) & (self._values[children] == next_bytes)
        )


class Lattice:
    """Segmentation lattice whose nodes are byte positions in the words and whose edges are piece occurrences."""

    def __init__(self, trie: PieceTrie, words: pa.BinaryArray):
        data, offsets = from_binaries(
            pc.binary_join_element_wise(b" ", words, _SEPARATOR, b"")
        )
        self._bounds = offsets
        self._vocabulary = trie.size

        edges = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int32)
        while len(starts):
            length = len(edges) + 1
            nodes = trie.follow(nodes, data[starts + length - 1])
            active = np.flatnonzero(nodes)
            starts, nodes = starts[active], nodes[active]
            matches = np.flatnonzero(trie.piece_at[nodes] >= 0)
            edges.append(
                (
                    starts[matches],
                    starts[matches] + length,
                    trie.piece_at[nodes[matches]],
                )
            )
        starts, ends, pieces = map(np.concatenate, zip(*edges))

        # Every path goes through the cut points (`_joints`), nodes that no edge spans, so the segments between them
        # are scored separately, each from node 0. Edges ending at the same depth are independent and form one step.
        positions = np.arange(len(data))
        max_ends = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(max_ends, starts + 1, ends)
        self._joints = np.maximum.accumulate(max_ends)[:-1] <= positions
        depths = ends - np.maximum.accumulate(positions * self._joints)[starts]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max())), kind="stable"
        )
        self._starts = (starts * ~self._joints[starts])[order]
        self._ends = ends[order]
        self._pieces = pieces[order]
        self._steps = run_offsets(depths[order]).tolist()

    def log_likelihoods(self, log_weights: np.ndarray) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all of its segmentations."""
        return row_sums(
            np.where(self._joints, self._forward(log_weights[self._pieces]), 0),
            self._bounds,
        )

    def expected_counts(
        self, log_weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighting every segmentation by its posterior probability."""
        weights = log_weights[self._pieces]
        forward = self._forward(weights)
        edge_counts = np.exp(forward[self._starts] + weights - forward[self._ends])
        node_counts = np.where(
            self._joints, np.repeat(word_counts, np.diff(self._bounds)), 0.0
        )
        for end, start in pairwise(self._steps[::-1]):
            edge_counts[start:end] *= node_counts[self._ends[start:end]]
            node_counts[self._starts[start:end]] += edge_counts[start:end]
        return np.bincount(self._pieces, edge_counts, self._vocabulary)

    def _forward(self, weights: np.ndarray) -> np.ndarray:
        forward = np.full(len(self._joints), -np.inf)
        forward[self._bounds[:-1]] = 0
        for start, end in pairwise(self._steps):
            np.logaddexp.at(
                forward,
                self._ends[start:end],
                forward[self._starts[start:end]] + weights[start:end],
            )
        return forward
