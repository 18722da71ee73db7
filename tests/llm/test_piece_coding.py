"""Tests for shared-prefix Viterbi encoding against SentencePiece, and for lossless decoding."""

import random
import struct

import pytest
from sentencepiece import SentencePieceProcessor

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_texts
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.piece_coding import decode_documents, encode_documents, read_model
from tillroll.runtime import create_small_dataframe


@pytest.fixture
def unigram_model(tmp_path) -> str:
    """Write a synthetic unigram model without byte fallback in protobuf wire format and return its path."""
    rng = random.Random(0)
    pieces = {"".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(60)} | {
        *"abc▁",
        "▁a",
        "▁ab",
        "▁cc",
    }
    entries = [
        ("<unk>", 0.0, 2),
        *((piece, -rng.uniform(1, 9), 1) for piece in sorted(pieces)),
    ]

    def encode_field(tag: bytes, payload: bytes) -> bytes:
        return tag + bytes([len(payload)]) + payload

    encoded = (
        encode_field(b"\n", text.encode())
        + struct.pack("<BfBB", 21, score, 24, piece_type)
        for text, score, piece_type in entries
    )
    path = tmp_path / "unigram.model"
    path.write_bytes(b"".join(encode_field(b"\n", entry) for entry in encoded))
    return str(path)


def test_encoding_matches_sentencepiece_and_round_trips(spark):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices([*"aaeinnt=-.é\n漢", " ", "    "], k=40))
        for _ in range(400)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *sample_texts(150),
        " " * 70,
        "=" * 5001,
        random_text(1, 30_000),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]
    processor = SentencePieceProcessor(model_proto=read_model())

    encoded = encode_documents(documents(spark, rows))

    assert_same_rows(
        encoded, [(doc_id, processor.encode(text or ""), True) for doc_id, text in rows]
    )
    assert_same_rows(
        decode_documents(encoded), [(doc_id, text or "") for doc_id, text in rows]
    )


def test_unigram_encoding_selects_most_probable_segmentation(spark, unigram_model):
    rng = random.Random(2)
    texts = ["".join(rng.choices("aabbcc  xy", k=25)) for _ in range(300)]
    processor = SentencePieceProcessor(model_file=unigram_model)

    encoded = sorted(
        collect_rows(
            encode_documents(documents(spark, enumerate(texts)), unigram_model)
        )
    )

    for (_, ids, _), text in zip(encoded, texts, strict=True):
        assert processor.decode(ids) == processor.decode(processor.encode(text))
        assert sum(map(processor.get_score, ids)) == pytest.approx(
            sum(map(processor.get_score, processor.encode(text)))
        )


def test_handles_edge_case_ids_literal_space_marker_and_empty_input(spark):
    ids_df = create_small_dataframe(
        spark,
        [(1, None), (2, [1, 2]), (3, [None, 99_999]), (4, [258])],
        "doc_id long, ids array<int>",
    )

    assert_same_rows(
        decode_documents(ids_df), [(1, ""), (2, ""), (3, "⁇  ⁇ "), (4, "\ufffd")]
    )
    assert not encode_documents(documents(spark, [(1, "a▁b")])).first().lossless
    assert collect_rows(decode_documents(encode_documents(documents(spark, [])))) == []
