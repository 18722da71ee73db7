"""Executor-side text utilities: size-bounded chunking, word tokenization and Arrow UDF helpers."""

import os
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from tillroll.llm.arrays import (
    GOLDEN_GAMMA,
    from_binaries,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_binaries,
)

MEGABYTE = 1 << 20


def build_byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching the pattern to 1 and all others to 0."""
    return bytes(
        re.fullmatch(pattern, bytes([value])) is not None for value in range(256)
    )


WORD_BYTES = build_byte_class(rb"[^\x20\x09-\x0D]")


def get_tokenizer_path(name: str) -> str:
    """Return the path of a vocabulary file in TOKENIZER_DIR. Executors do not need access to that directory."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Give the path of {name}, or set TOKENIZER_DIR to its folder."
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def iter_chunks(texts: pa.Array, size: int = MEGABYTE) -> Iterator[slice]:
    """Yield slices of consecutive rows totalling at most `size` bytes. An oversized row gets its own chunk."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        end = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield slice(start, end)
        start = end


def apply_text_udf(
    text: Column | str,
    return_type: str,
    setup: Callable[[], Callable[[pa.Array], pa.Array]],
    chunk_size: int = MEGABYTE,
) -> Column:
    """Apply an Arrow UDF to chunks of whole texts. `setup` runs once per task and returns the function to apply.

    Nulls are passed as empty strings, and invalid UTF-8 bytes as replacement characters.
    """

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for texts in batches:
            compute = compute or setup()
            for chunk in iter_chunks(texts, chunk_size):
                yield compute(texts[chunk])

    return text_udf(make_valid_utf8(coalesce(text, lit(""))))


def byte_class_mask(data: np.ndarray, byte_class: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(byte_class), bool)


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at each position as a little-endian uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


class Words(NamedTuple):
    """Tokenized texts: the concatenated word bytes, each word's byte offset, and each text's first word index."""

    data: np.ndarray
    offsets: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, byte_class: bytes = WORD_BYTES) -> "Words":
        """Split texts into words, defined as maximal runs of bytes in `byte_class`."""
        data, text_offsets = from_binaries(texts)
        is_word_byte = byte_class_mask(data, byte_class)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[text_offsets] = False
        is_word_start = is_word_byte & ~is_continuation[:-1]
        offsets = np.flatnonzero(np.append(is_word_start[is_word_byte], True))
        return cls(
            data[is_word_byte],
            offsets,
            np.searchsorted(np.flatnonzero(is_word_start), text_offsets),
        )

    def array(self) -> pa.BinaryArray:
        return to_binaries(self.data, self.offsets)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words and return their integer codes."""
        return self.array().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is deterministic across tasks."""
        lengths = np.diff(self.offsets)
        lane_counts = (lengths + 7) >> 3
        lane_indices = concat_ranges(0, lane_counts)
        starts = np.repeat(self.offsets[:-1], lane_counts) + 8 * lane_indices
        unused_bits = (64 - 8 * np.diff(starts, append=len(self.data))).astype(
            np.uint64
        )
        lane_hashes = mix64(
            (sliding_uint64(self.data)[starts] << unused_bits)
            + lane_indices.astype(np.uint64) * GOLDEN_GAMMA
        )
        return row_sums(lane_hashes, lengths_to_offsets(lane_counts)) + lengths.astype(
            np.uint64
        )


class WordCache:
    """Memoizes a per-word computation, caching results for the first `size` bytes of distinct words in a task."""

    def __init__(
        self, compute: Callable[[pa.BinaryArray], pa.Array], size: int = 6 * MEGABYTE
    ):
        self._compute, self._size = compute, size
        self._words = pa.array([], pa.binary())
        self._results = compute(self._words)

    def __call__(self, words: pa.BinaryArray) -> pa.Array:
        n_cached = len(self._words)
        encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary[n_cached:])]
        )
        n_to_cache = (
            int(
                np.searchsorted(
                    from_binaries(encoded.dictionary)[1], self._size, "right"
                )
            )
            - 1
        )
        self._words, self._results = (
            encoded.dictionary[:n_to_cache],
            results[:n_to_cache],
        )
        return results.take(encoded.indices[n_cached:])
