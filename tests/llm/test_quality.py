"""Tests for quality metrics against pure-Python reference implementations."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_texts,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.quality import QualityRules, assess_quality, suffix_array


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def brute_force_repeat_metrics(text, min_chars):
    words = split_words(text)
    covered = set()
    longest = 0
    for i, j in combinations(range(len(words)), 2):
        length = 0
        while j + length < len(words) and words[i + length] == words[j + length]:
            length += 1
        if (num_chars := sum(map(len, words[i : i + length]))) >= min_chars:
            covered.update(range(i, i + length), range(j, j + length))
            longest = max(longest, num_chars)
    return (
        sum(len(words[pos]) for pos in covered) / max(sum(map(len, words)), 1),
        longest,
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=60))
def test_suffix_array_sorts_suffixes(symbols):
    symbols = [*symbols, -1]
    assert suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


def test_base_metrics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a\n \n \na\na\r\n\n#<",
        "a a a a",
        "ho " * 400_000,
        *sample_texts(400),
    ]
    rows = [(None, "no id"), (0, None), *enumerate(texts)]

    result = assess_quality(documents(spark, rows))

    assert_same_rows(
        result.select(result.columns[:7]),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in rows],
    )


def test_repeated_fraction_and_longest_repeat_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["a", "bé", "ccc"], k=rng.randint(0, 70)))
        for _ in range(150)
    ]

    result = assess_quality(
        documents(spark, enumerate(texts)), QualityRules(min_repeat=11)
    )

    expected = [
        (doc_id, *brute_force_repeat_metrics(text, 11))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result.select("doc_id", "repeated_fraction", "longest_repeat"), expected
    )


def test_rejects_repetitive_documents_that_pass_base_rules(spark):
    texts = [
        random_text(1, 200),
        f"{random_text(2, 45)} {random_text(3, 110)} {random_text(2, 45)}",
        f"{random_text(4, 500)} {random_text(5, 5000)} {random_text(4, 500)}",
        f"{random_text(6, 60)} {'哈嘿' * 400}",
    ]

    result = assess_quality(documents(spark, enumerate(texts))).select(
        "doc_id", "base_failed", "kept"
    )

    assert_same_rows(
        result,
        [(0, False, True), (1, False, False), (2, False, False), (3, False, False)],
    )


def test_rejects_null_and_blank_texts_and_handles_empty_input(spark):
    assert [
        row.kept
        for row in assess_quality(documents(spark, [(1, None), (2, " ")])).collect()
    ] == [False, False]
    assert collect_rows(assess_quality(documents(spark, []))) == []
