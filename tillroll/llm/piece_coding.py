"""SentencePiece encoding and decoding using shared-prefix Viterbi.

Each task sorts the distinct marker-prefixed words that are not yet cached. Sorted order is a depth-first traversal of
their trie, so the forward scores for the prefix shared with the previous word are still on the stack, and only the
remaining characters are scored. No shuffle is needed.

In a unigram model, each piece adds its own score. A BPE model has merge ranks instead: its encoding is the unique
segmentation in which every adjacent pair of pieces re-encodes to the same pair. A piece therefore scores zero after a
compatible piece and negative infinity after any other, which lets the same search handle both model types.
"""

import functools
import math
from collections.abc import Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from tillroll.llm.arrays import (
    from_binaries,
    from_lists,
    lengths_to_offsets,
    to_binaries,
    to_lists,
    to_structs,
)
from tillroll.llm.texts import MEGABYTE, WordCache, apply_text_udf, get_tokenizer_path

WORD_START_MARKER = "▁"


def encode_documents(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Encode each row, returning doc_id, `ids` and `lossless` (whether the ids decode back to the original text).

    The round trip is lossy if normalization changes the text or the text contains the word start marker, which decodes
    as a space. Null text is treated as empty and has no ids. Ties between segmentations go to the longer last piece.
    Rows are encoded independently, regardless of doc_id; other columns are ignored.
    """
    model = _broadcast_model(docs, model_path)

    def build_encoder():
        coder = PieceCoder(PieceModel(model.value))

        def encode(texts: pa.Array) -> pa.Array:
            ids = coder.encode(texts)
            return to_structs(
                ids=ids, lossless=pc.equal(coder.decode(ids), texts.cast(pa.binary()))
            )

        return encode

    encoded = apply_text_udf(
        "text", "ids array<int>, lossless boolean", build_encoder, 4 * MEGABYTE
    )
    return docs.select("doc_id", encoded.alias("coded")).select("doc_id", "coded.*")


def decode_documents(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode rows of doc_id and ids into doc_id and `text`.

    A null array decodes to empty text. Control ids produce no output, a null or unknown id produces the model's unknown
    symbol, and byte pieces that are not valid UTF-8 produce replacement characters.
    """
    model = _broadcast_model(encoded, model_path)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(PieceCoder(PieceModel(model.value)).decode, batches)

    return encoded.select(
        "doc_id", make_valid_utf8(decode("ids").cast("string")).alias("text")
    )


def read_model(path: str | None = None) -> bytes:
    return Path(path or get_tokenizer_path("piece_bpe_32k.model")).read_bytes()


def _broadcast_model(df: DataFrame, path: str | None) -> Broadcast:
    return df.sparkSession.sparkContext.broadcast(read_model(path))


class PieceModel:
    """The vocabulary and normalizer of a SentencePiece model. User-defined symbols are treated as ordinary pieces."""

    def __init__(self, model_proto: bytes):
        processor = SentencePieceProcessor(model_proto=model_proto)
        self.normalize = processor.normalize
        self.unknown_id = processor.unk_id()
        self.ids: dict[str, int] = {}
        self.scores: dict[str, float] = {}
        self.byte_ids: dict[int, int] = {}
        self.surfaces: list[bytes] = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self.byte_ids[int(piece[1:-1], 16)] = piece_id
                self.surfaces.append(bytes([int(piece[1:-1], 16)]))
            elif (
                processor.is_control(piece_id)
                or processor.is_unknown(piece_id)
                or processor.is_unused(piece_id)
            ):
                self.surfaces.append(processor.decode([piece_id]).encode())
            else:
                self.ids[piece], self.scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                self.surfaces.append(piece.replace(WORD_START_MARKER, " ").encode())
        if any(
            WORD_START_MARKER in piece.lstrip(WORD_START_MARKER) for piece in self.ids
        ):
            raise ValueError("The model has pieces that span several words.")
        self.by_merges = all(score.is_integer() for score in self.scores.values())


class PieceCoder:
    """A per-task SentencePiece encoder and decoder."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._surfaces = pa.array(model.surfaces, pa.binary())
        self._prefixes = {
            piece[:end] for piece in model.ids for end in range(1, len(piece) + 1)
        }
        self._unknown_score = min(model.scores.values()) - 10
        self._stages = functools.lru_cache(1 << 16)(self._merge_stages)
        self._gain = (
            functools.lru_cache(1 << 18)(self._merge_gain)
            if model.by_merges
            else self._unigram_gain
        )
        self._memo = WordCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, bounds = from_binaries(
            pa.array(map(self._model.normalize, texts.to_pylist()), pa.string())
        )
        first, second, third = WORD_START_MARKER.encode()
        markers = np.flatnonzero(
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[bounds] = is_word_start[
            markers[np.diff(markers, prepend=-4) > 3]
        ] = True
        word_offsets = np.flatnonzero(is_word_start)
        ids, offsets = from_lists(self._memo(to_binaries(data, word_offsets)))
        return to_lists(ids, offsets[np.searchsorted(word_offsets, bounds)])

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        flat = ids.flatten().fill_null(-1).to_numpy()
        flat = np.where(
            (flat >= 0) & (flat < len(self._surfaces)), flat, self._model.unknown_id
        )
        pieces = to_lists(
            self._surfaces.take(flat),
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()),
        )
        texts = pc.binary_join(pieces, b"")
        if not self._model.normalize("a").startswith(WORD_START_MARKER):
            return texts
        return pc.if_else(
            pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        order = pc.sort_indices(words).to_numpy()
        ids = pa.array(
            self._traverse(words.take(order).cast(pa.string()).to_pylist()),
            pa.list_(pa.int32()),
        )
        return ids.take(np.argsort(order))

    def _traverse(self, sorted_words: list[str]) -> Iterator[list[int]]:
        """Yield each word's ids, stacking (best score, last piece, earliest start of a longer piece) per prefix."""
        vocab = self._model.ids
        prefixes = self._prefixes
        gain = self._gain
        stack, prev_word = [(0.0, "", 0)], ""
        for word in sorted_words:
            common_prefix_len = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                common_prefix_len += 1
            del stack[common_prefix_len + 1 :]
            min_start = stack[-1][2]
            for end in range(common_prefix_len + 1, len(word) + 1):
                while min_start < end - 1 and word[min_start:end] not in prefixes:
                    min_start += 1
                best_score, best_piece = -math.inf, word[end - 1]
                for start in range(min_start, end):
                    piece = word[start:end]
                    if piece in vocab or start == end - 1:
                        score, prev_piece, _ = stack[start]
                        if (score := score + gain(prev_piece, piece)) > best_score:
                            best_score, best_piece = score, piece
                        if (
                            score == 0
                        ):  # Gains are never positive, so zero is the best possible score.
                            break
                stack.append((best_score, best_piece, min_start))
            prev_word = word
            yield self._backtrack(stack)

    def _backtrack(self, stack: list[tuple[float, str, int]]) -> list[int]:
        model, ids, end = self._model, [], len(stack) - 1
        while end:
            piece = stack[end][1]
            end -= len(piece)
            if piece in model.ids:
                ids.append(model.ids[piece])
            elif model.byte_ids:
                ids.extend(model.byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [model.unknown_id]:
                ids.append(model.unknown_id)
        return ids[::-1]

    def _unigram_gain(self, prev_piece: str, piece: str) -> float:
        return self._model.scores.get(piece, self._unknown_score)

    def _merge_gain(self, prev_piece: str, piece: str) -> float:
        """Replay both pieces' merges in rank order; they are compatible if no cross-boundary merge applies first."""
        left = iter(self._stages(prev_piece))
        right = iter(self._stages(piece))
        (_, left_symbol, left_rank), (right_symbol, _, right_rank) = next(left), next(
            right
        )
        while True:
            boundary_rank = (
                self._model.scores.get(left_symbol + right_symbol, -math.inf)
                if prev_piece
                else -math.inf
            )
            if boundary_rank > left_rank and boundary_rank >= right_rank:
                return -math.inf
            if right_rank > left_rank:
                right_symbol, _, right_rank = next(right)
            elif left_rank > -math.inf:
                _, left_symbol, left_rank = next(left)
            else:
                return 0.0 if right_symbol == piece else -math.inf

    def _merge_stages(self, piece: str) -> list[tuple[str, str, float]]:
        """Apply BPE to a piece's characters and return (first symbol, last symbol, next merge rank) for each stage."""
        symbols, stages = list(piece) or [""], []
        while True:
            ranks = [
                self._model.scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            best_rank = max(ranks, default=-math.inf)
            stages.append((symbols[0], symbols[-1], best_rank))
            if best_rank == -math.inf:
                return stages
            index = ranks.index(best_rank)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
