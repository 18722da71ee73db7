"""Best-fit packing of tokenized documents into training sequences (Ding et al., 2024).

Only documents longer than a sequence are split. The pieces are hash-partitioned into shards of bounded size and sorted
by descending length. A task then assigns each piece to the fullest sequence in its shard that can still fit it.
"""

import json
import zlib
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_list,
    desc,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from tillroll.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    to_binaries,
    to_lists,
)
from tillroll.llm.texts import (
    MEGABYTE,
    WordCache,
    build_byte_class,
    iter_chunks,
    byte_class_mask,
    get_tokenizer_path,
)

# Bytes that never start a whitespace character in UTF-8.
_KNOWN_VISIBLE_BYTES = build_byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_WORDS_PER_CALL = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = 1024,
    eos_id: int = 2,
    shard_documents: int = 16_384,
    with_ids: bool = True,
) -> DataFrame:
    """Return one row per piece: doc_id, piece, start, length, ids_crc32, `ids` (if `with_ids`), sequence_id and offset.

    Each document is tokenized, treating special tokens as plain text, and `eos_id` is appended. Documents longer than
    `capacity` are split into full-length pieces, except that the first may be shorter. Larger shards pack slightly
    more tightly.

    A null or empty text yields only `eos_id`. Every row is packed, even if its doc_id is null or duplicated. Pieces of
    equal length are placed in order of doc_id and piece, so the output is deterministic. Other columns are ignored.
    """
    pieces = _tokenize_and_split(
        docs,
        tokenizer_path or get_tokenizer_path("byte_bpe_50k.json"),
        capacity,
        eos_id,
        with_ids,
    )
    n_shards = max(1, -(-docs.count() // shard_documents))

    def assign_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_shard = sequences = None
        for batch in batches:
            slots = np.zeros((2, len(batch)), np.int64)
            for row, (shard, length) in enumerate(
                zip(batch["shard"].to_pylist(), batch["length"].to_pylist())
            ):
                if shard != current_shard:
                    current_shard = shard
                    sequences = OpenSequences(capacity)
                sequence_index, offset = sequences.place(length)
                slots[:, row] = sequence_index * n_shards + shard, offset
            yield batch.drop_columns("shard").append_column(
                "sequence_id", slots[0]
            ).append_column("offset", slots[1])

    return (
        pieces.withColumn(
            "shard", pmod(xxhash64("doc_id", "piece", "ids_crc32"), lit(n_shards))
        )
        .repartition("shard")
        .sortWithinPartitions("shard", desc("length"), "doc_id", "piece", "ids_crc32")
        .mapInArrow(
            assign_sequences, f"{pieces.schema.toDDL()}, sequence_id long, offset long"
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return each sequence's `ids`, plus the `doc_ids` and `lengths` of its pieces for building attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids"))).alias(
        "parts"
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id",
            "flatten(parts.ids) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


class OpenSequences:
    """A segment tree with one leaf per remaining capacity. Each node stores the maximum available in its subtree."""

    def __init__(self, capacity: int):
        self._capacity, self._opened = capacity, 0
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room = [[] for _ in range(capacity)]

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to the best-fit sequence, or to a new one; return the sequence index and the offset in it."""
        if self._tree[1] < length:
            sequence_index = self._opened
            remaining = self._capacity
            self._opened += 1
        else:
            node = 1
            while node < self._leaves:
                node = 2 * node + (self._tree[2 * node] < length)
            remaining = node - self._leaves
            sequence_index = self._with_room[remaining].pop()
            self._refresh(remaining)
        if remaining > length:
            self._with_room[remaining - length].append(sequence_index)
            self._refresh(remaining - length)
        return sequence_index, self._capacity - remaining

    def _refresh(self, remaining: int) -> None:
        node = self._leaves + remaining
        self._tree[node] = remaining if self._with_room[remaining] else 0
        while node := node // 2:
            self._tree[node] = max(self._tree[2 * node], self._tree[2 * node + 1])


def _tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, eos_id: int, with_ids: bool
) -> DataFrame:
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )
    by_word = _supports_per_word_encoding(json.loads(tokenizer_json.value))

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in batches:
            encode = encode or _build_encoder(tokenizer_json.value, by_word)
            for rows in iter_chunks(batch["text"], 4 * MEGABYTE):
                ids, bounds = encode(batch["text"][rows])
                ids, doc_lengths = (
                    np.insert(ids, bounds[1:], eos_id).astype("<i4", copy=False),
                    np.diff(bounds) + 1,
                )
                n_pieces = -(-doc_lengths // capacity)
                doc_rows = offsets_to_row_indices(lengths_to_offsets(n_pieces))
                piece_index = concat_ranges(0, n_pieces)
                ends = (
                    doc_lengths[doc_rows]
                    - (n_pieces[doc_rows] - 1 - piece_index) * capacity
                )
                lengths = np.minimum(ends, capacity)
                offsets = lengths_to_offsets(lengths)
                columns = {
                    "doc_id": batch["doc_id"][rows].take(doc_rows),
                    "piece": piece_index.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "ids_crc32": [
                        zlib.crc32(token_ids)
                        for token_ids in np.split(ids, offsets[1:-1])
                    ],
                }
                yield pa.record_batch(
                    columns | ({"ids": to_lists(ids, offsets)} if with_ids else {})
                )

    schema = (
        "doc_id long, piece int, start long, length long, ids_crc32 long"
        + ", ids array<int>" * with_ids
    )
    texts = docs.selectExpr(
        "cast(doc_id AS long) AS doc_id", "make_valid_utf8(coalesce(text, '')) AS text"
    )
    return texts.mapInArrow(split_into_pieces, schema)


def _supports_per_word_encoding(config: dict) -> bool:
    """Check for plain byte-level BPE, where a space before a non-whitespace character always starts a token."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_options))
        and all(token["special"] for token in config["added_tokens"])
    )


def _word_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mark spaces followed by a non-whitespace character in the same row. The mask includes the end position."""
    is_visible = np.append(byte_class_mask(data, _KNOWN_VISIBLE_BYTES), False)
    is_visible[bounds] = False
    return np.append((data == ord(" ")) & is_visible[1:], False)


def _build_encoder(
    tokenizer_json: str, by_word: bool
) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
    """Return a function mapping texts to token ids and offsets. With `by_word`, each distinct word is encoded once."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts.cast(pa.string()).to_pylist()
        )
        return from_lists(pa.array(ids, pa.list_(pa.int32())))

    if not by_word:
        return encode_texts
    token_lengths = np.array(
        [len(tokenizer.id_to_token(i) or "") for i in range(tokenizer.get_vocab_size())]
    )

    def encode_words(words: pa.BinaryArray) -> pa.ListArray:
        data, bounds = from_binaries(words)
        is_batch_boundary = ~_word_starts(data, bounds)[bounds] | (
            np.arange(len(bounds)) % _WORDS_PER_CALL == 0
        )
        ids, _ = encode_texts(to_binaries(data, bounds[is_batch_boundary]))
        return to_lists(
            ids, np.searchsorted(lengths_to_offsets(token_lengths[ids]), bounds)
        )

    word_cache = WordCache(encode_words)

    def encode_by_word(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = from_binaries(texts)
        is_word_start = _word_starts(data, bounds)
        is_word_start[bounds] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, offsets = from_lists(word_cache(to_binaries(data, word_offsets)))
        return ids, offsets[np.searchsorted(word_offsets, bounds)]

    return encode_by_word
