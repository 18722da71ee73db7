"""Tests for sequence packing against direct tokenizer output and a linear best-fit search."""

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_texts
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.packing import OpenSequences, assemble_sequences, pack_documents
from tillroll.llm.texts import get_tokenizer_path


def test_place_selects_best_fit_sequence():
    rng = random.Random(0)
    sequences = OpenSequences(100)
    free_space = []
    for length in (rng.randint(1, 100) for _ in range(2000)):
        best_fit_space = min(
            (space for space in free_space if space >= length), default=100
        )
        sequence_id, offset = sequences.place(length)
        if sequence_id == len(free_space):
            free_space.append(100)
        assert (free_space[sequence_id], offset) == (
            best_fit_space,
            100 - best_fit_space,
        )
        free_space[sequence_id] -= length


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunks_match_tokenizer_output_and_fill_sequences_without_gaps(spark, name):
    rng = random.Random(1)
    fuzz_texts = [
        "".join(rng.choices([*" \n\t'sa1.é\u00a0\u2003\u3000д漢\x1c", "  "], k=30))
        for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *fuzz_texts,
        *sample_texts(200),
        random_text(1, 50_000),
        " a" * 1023,
        " a" * 1024,
        " a" * 2047,
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    tokenizer.encode_special_tokens = True

    chunks = pack_documents(
        documents(spark, enumerate(texts)),
        get_tokenizer_path(name),
        shard_documents=300,
    )

    tokens_by_doc = defaultdict(list)
    positions_by_sequence = defaultdict(list)
    for (
        doc_id,
        chunk_index,
        start,
        length,
        checksum,
        ids,
        sequence_id,
        offset,
    ) in sorted(collect_rows(chunks)):
        assert (start, length) == (len(tokens_by_doc[doc_id]), len(ids))
        assert chunk_index == 0 or length == 1024
        assert checksum == zlib.crc32(np.array(ids, "<u4"))
        tokens_by_doc[doc_id] += ids
        positions_by_sequence[sequence_id] += range(offset, offset + length)
    assert list(tokens_by_doc.values()) == [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for t in texts
    ]
    assert all(
        sorted(positions) == list(range(min(len(positions), 1024)))
        for positions in positions_by_sequence.values()
    )
    assert (
        len(positions_by_sequence) <= sum(map(len, tokens_by_doc.values())) / 1024 + 3
    )


def test_packs_null_and_duplicate_rows_independently_of_input_order(spark):
    rows = [(1, " a a a"), (1, " a a a"), (None, " a"), (2, None), (3, "")]
    packed = [
        assemble_sequences(pack_documents(documents(spark, input_rows), capacity=6))
        for input_rows in (rows, rows[::-1])
    ]

    assert_same_rows(*packed)
    assert sorted(lengths for *_, lengths in collect_rows(packed[0])) == [
        [4, 1, 1],
        [4, 2],
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(pack_documents(documents(spark, []))) == []
