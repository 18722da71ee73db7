"""Task-local sparse suffix arrays: sampling suffixes and scanning them in sorted order for long matches.

A window is a substring of the minimum match length. Each window selects one position, its minimizer, based only on
its content, so identical windows select the same offset. Only suffixes that start at these anchors are indexed,
about one in twelve. Each entry stores the bytes its windows cover both before and after the anchor, so matches are
verified by exact byte comparison without access to the source texts.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    offsets_to_row_indices,
    concat_ranges,
    run_offsets,
    run_starts,
)
from tillroll.llm.texts import MEGABYTE, iter_chunks, sliding_uint64

_CHUNK_BYTES = MEGABYTE // 4
_SIGN_BIT = np.uint64(1 << 63)

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


class Anchors(NamedTuple):
    """Anchors in a chunk of bytes. Each is the minimizer of the windows that start `near` to `far` bytes before it."""

    at: np.ndarray
    near: np.ndarray
    far: np.ndarray
    doc_ids: np.ndarray
    positions: np.ndarray

    def split(self, mask: np.ndarray) -> tuple["Anchors", np.ndarray]:
        """Explode the anchors selected by `mask` into one per window. Return all anchors and the expanded mask."""
        counts = np.where(mask, self.far - self.near + 1, 1)
        offsets, _, far, doc_ids, positions, mask = (
            np.repeat(column, counts) for column in (*self, mask)
        )
        near = concat_ranges(self.near, counts)
        return (
            Anchors(offsets, near, np.where(mask, near, far), doc_ids, positions),
            mask,
        )


class SuffixArrays:
    """Builds, merges and scans sparse suffix arrays for a fixed window length."""

    def __init__(self, window: int):
        if not 16 <= window <= 500:
            raise ValueError("Matches must have a least length of 16 to 500 bytes.")
        self.window = window
        self.reach = window * 4 // 9
        # Length of the head: the prefix of a suffix that is contained in all of its windows.
        self.head = window - self.reach
        self.spacing = self.reach // 2 + 1
        # Entries sort as raw bytes. Each can represent `count` occurrences in its document, `stride` bytes apart.
        self.entry = np.dtype(
            [
                ("suffix", "u1", window),
                ("before", "u1", self.reach),
                ("near", "u1"),
                ("far", "u1"),
                ("doc", ">u8"),
                ("position", ">i4"),
                ("stride", ">i4"),
                ("count", ">i4"),
            ]
        )

    def anchored(
        self, excerpts: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Anchors]]:
        """Yield the bytes, per-position prefix hashes and anchors for each chunk of excerpts."""
        for batch in excerpts:
            for rows in iter_chunks(batch["bytes"], _CHUNK_BYTES):
                data, bounds = from_binaries(batch["bytes"][rows])
                doc_ids = batch["doc_id"][rows].to_numpy()
                starts = batch["start"][rows].to_numpy()
                for offset in range(0, len(data) - self.window + 1, _CHUNK_BYTES):
                    chunk = data[offset : offset + _CHUNK_BYTES + self.window - 1]
                    yield chunk, *self._anchors(chunk, bounds - offset, doc_ids, starts)

    def _anchors(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        doc_ids: np.ndarray,
        starts: np.ndarray,
    ) -> tuple[np.ndarray, Anchors]:
        count = len(data) - self.head + 1
        words = sliding_uint64(data).copy()
        hashes = np.zeros(count, np.uint64)
        for word_offset in (*range(0, self.head - 8, 8), self.head - 8):
            hashes += words[word_offset : word_offset + count]
            hashes *= GOLDEN_GAMMA
        minimizers = hashes >> 32 << 32 | np.arange(count, dtype=np.uint64)
        width = 1
        while width <= self.reach:
            step = min(width, self.reach + 1 - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        runs = run_offsets(minimizers)
        offsets = minimizers[runs[:-1]].astype(np.uint32).astype(np.int64)
        rows = np.searchsorted(bounds, offsets, "right") - 1
        first, last = np.maximum(runs[:-1], bounds[rows]), np.minimum(
            runs[1:] - 1, bounds[rows + 1] - self.window
        )
        offsets, rows, first, last = (
            column[first <= last] for column in (offsets, rows, first, last)
        )
        anchors = Anchors(
            offsets,
            offsets - last,
            offsets - first,
            doc_ids[rows],
            starts[rows] + offsets - bounds[rows],
        )
        return hashes.view(np.int64), anchors

    def entries(self, data: np.ndarray, anchors: Anchors) -> np.ndarray:
        """Build unsorted entries for the anchors. Bytes outside an anchor's windows are zero; `before` is reversed."""
        context = sliding_window_view(
            np.pad(data, (self.reach, self.window)), self.reach + self.window
        )[anchors.at]
        prefix_masks = np.tri(self.window + 1, self.window, -1, np.uint8)
        entries = np.zeros(len(context), self.entry)
        entries["suffix"] = (
            context[:, self.reach :] * prefix_masks[self.window - anchors.near]
        )
        entries["before"] = (
            context[:, self.reach - 1 :: -1] * prefix_masks[anchors.far, : self.reach]
        )
        entries["near"], entries["far"], entries["position"] = (
            anchors.near,
            anchors.far,
            anchors.positions,
        )
        entries["doc"], entries["count"] = (
            anchors.doc_ids.view(np.uint64) ^ _SIGN_BIT,
            1,
        )
        return entries

    def order(self, entries: np.ndarray) -> np.ndarray:
        """Return the indices that sort the entries into a suffix array. Presorted runs only need merging."""
        return np.argsort(entries.view(f"S{self.entry.itemsize}"), kind="stable")

    def merge(self, *arrays: np.ndarray) -> np.ndarray:
        entries = np.concatenate([array.view(np.uint8) for array in arrays]).view(
            self.entry
        )
        return entries.take(self.order(entries))

    def meeting(self, level: np.ndarray, array: np.ndarray) -> np.ndarray:
        """Semi-join `level` with `array` on the head prefix. `array` must not be empty."""
        level_keys = self._leading(level, self.head)
        array_keys = self._leading(array, self.head)
        return level.compress(
            array_keys.take(np.searchsorted(array_keys, level_keys), mode="clip")
            == level_keys
        )

    def firsts(self, array: np.ndarray) -> np.ndarray:
        """Return a mask of the first entry in each group with identical windows."""
        return run_starts(self._leading(array, self.window + self.reach + 2))

    def repeats(self, array: np.ndarray) -> np.ndarray:
        """Return a mask of the entries whose windows are identical to those of an entry in an earlier document."""
        is_first = self.firsts(array)
        return array["doc"] > array["doc"][is_first][np.cumsum(is_first) - 1]

    def fold_periods(self, array: np.ndarray) -> np.ndarray:
        """Run-length encode evenly spaced duplicates within each document in place, and return the indices to keep."""
        strides = np.diff(array["position"], prepend=0) * ~(
            self.firsts(array) | run_starts(array["doc"])
        )
        runs = run_offsets(strides, np.cumsum(strides == 0))
        array["stride"], array["count"][runs[:-1]] = strides, np.diff(runs)
        return runs[:-1]

    def partial_matches(self, array: np.ndarray) -> Iterator[Spans]:
        """Yield the spans of individual windows that an entry shares with an entry in an earlier document.

        Two entries share the window starting `shift` bytes before their anchors if they fall in the same LCP interval
        in both directions: `window - shift` matching bytes from the anchor, and `shift` matching bytes before it.
        """
        sizes = np.diff(run_offsets(self._leading(array, self.head)))
        array = array.compress(np.repeat(sizes > 1, sizes))
        lcp = _common_prefix_lengths(array["suffix"])
        rev_keys = np.hstack([array["suffix"][:, : self.head], array["before"]])
        rev_order = np.argsort(rev_keys.view(f"S{self.window}").ravel(), kind="stable")
        rev_lcp = _common_prefix_lengths(rev_keys[rev_order])
        rank = np.argsort(rev_order)
        near = array["near"].copy()
        far = array["far"].copy()
        doc_ids = self.doc_ids(array)
        for shift in range(self.reach + 1):
            rows = np.flatnonzero((near <= shift) & (shift <= far))
            keys = (
                np.cumsum(lcp < self.window - shift)[rows] << 32
                | np.cumsum(rev_lcp < self.head + shift)[rank[rows]]
            )
            order = np.argsort(keys)
            rows = rows[order]
            groups = run_offsets(keys[order])
            is_repeat = (
                doc_ids[rows]
                > np.minimum.reduceat(doc_ids[rows], groups[:-1])[
                    offsets_to_row_indices(groups)
                ]
            )
            matched = array.take(rows[is_repeat])
            matched["near"] = matched["far"] = shift
            yield self.spans(matched)

    def spans(self, entries: np.ndarray) -> Spans:
        """Return the doc_id, start and end of the byte ranges covered by the entries' windows."""
        positions, strides, counts = (
            entries[name].astype(np.int64) for name in ("position", "stride", "count")
        )
        starts = positions - entries["far"]
        ends = positions - entries["near"] + self.window
        is_contiguous = strides <= ends - starts
        ends = ends + is_contiguous * strides * (counts - 1)
        counts = np.where(is_contiguous, 1, counts)
        shifts = concat_ranges(0, counts) * strides.repeat(counts)
        return (
            self.doc_ids(entries).repeat(counts),
            starts.repeat(counts) + shifts,
            ends.repeat(counts) + shifts,
        )

    def doc_ids(self, entries: np.ndarray) -> np.ndarray:
        return (entries["doc"] ^ _SIGN_BIT).view(np.int64)

    def _leading(self, entries: np.ndarray, length: int) -> np.ndarray:
        dtype_spec = {
            "names": ["bytes"],
            "formats": [f"S{length}"],
            "itemsize": self.entry.itemsize,
        }
        return entries.view(np.dtype(dtype_spec))["bytes"]


def _common_prefix_lengths(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in bytes, between each row and the previous row."""
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[1:] != rows[:-1]
    return differs.argmax(axis=1)
