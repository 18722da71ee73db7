"""Tests for suffix-array deduplication against a brute-force sliding-window reference."""

import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_texts
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm import suffix_index
from tillroll.llm.passages import find_repeats, remove_repeats
from tillroll.llm.suffix_index import (
    SuffixIndex,
    count_repeated_prefixes,
    to_full_text_excerpts,
)


def brute_force_repeats(rows, window_size=50):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        windows = [
            data[offset : offset + window_size]
            for offset in range(len(data) - window_size + 1)
        ]
        repeat_mask = bytearray(len(data))
        for offset, window in enumerate(windows):
            if window in seen:
                repeat_mask[offset : offset + window_size] = b"\1" * window_size
        seen.update(windows)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", repeat_mask)
        ]
        result.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte for byte, is_repeat in zip(data, repeat_mask) if not is_repeat
                ),
            )
        )
    return result


def test_duplicates_shared_lines_periodic_text_and_edge_cases_match_brute_force(spark):
    line = random_text(1, 40)
    long_text = random_text(2, 90_000)
    texts = [
        *(
            f"{random_text(seed, 9)}#{line[: 30 + seed % 40]}#{random_text(-seed, 9)}"
            for seed in range(10, 130)
        ),
        *(long_text, long_text[262_100:262_190], long_text[1000:300_000]),
        *(
            "a" * 300_000,
            "a" * 50,
            "a" * 49,
            "b" + "a" * 70 + "b",
            "\0" * 60,
            "x" + "\0" * 49,
        ),
        *("abc" * 400, "cab" * 17, (line + "!") * 5, f"{line[:60]}{'-' * 70}" * 6),
        *sample_texts(150),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [(i * 2**33 - 2**35, text) for i, text in enumerate(texts)]
    random.Random(1).shuffle(rows)

    assert_same_rows(
        find_repeats(documents(spark, rows), hot_uses=8), brute_force_repeats(rows)
    )


def test_random_small_alphabet_texts_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, "".join(rng.choices("a\0", [3, 2], k=rng.randint(0, 150))))
        for doc_id in range(200)
    ]

    assert_same_rows(
        find_repeats(documents(spark, rows), window=17, batches=3),
        brute_force_repeats(rows, 17),
    )


def test_index_merges_equal_size_levels_and_recovers_from_failed_batch(
    spark, target, monkeypatch
):
    rows = [
        (doc_id, f"{random_text(doc_id, 20)}|{random_text(doc_id // 2, 20)}")
        for doc_id in range(1, 11)
    ]
    batches = [
        to_full_text_excerpts(documents(spark, rows[i : i + 2]))
        for i in range(0, 10, 2)
    ]
    SuffixIndex.create(target, count_repeated_prefixes(batches[0], 50), capacity=10_000)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(suffix_index.Folder, "write_note", lambda *_: 1 / 0)
        SuffixIndex(spark, target).add(batches[0])

    repeats, level_sizes = [], []
    for batch in batches:
        repeats += collect_rows(SuffixIndex(spark, target).add(batch))
        level_sizes.append(sorted(SuffixIndex(spark, target).levels))

    assert level_sizes == [[1], [2], [1, 2], [4], [1, 4]]
    assert_same_rows(
        repeats,
        [(doc_id, spans) for doc_id, _, spans, _ in brute_force_repeats(rows) if spans],
    )
    with pytest.raises(ValueError, match="does not come after"):
        SuffixIndex(spark, target).add(batches[1])


def test_remove_repeats_keeps_utf8_valid_and_preserves_unaffected_rows(spark):
    passage = random_text(3, 20)
    unchanged_rows = [(1, f"é{passage}é"), (None, passage), (4, None), (5, "")]
    docs = documents(
        spark,
        [*unchanged_rows, (2, f"<ĩ{passage}è>"), (3, passage), (1, f"é{passage}é")],
    )

    assert_same_rows(
        remove_repeats(docs, batches=1), documents(spark, [*unchanged_rows, (2, "<>")])
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(find_repeats(documents(spark, []))) == []
