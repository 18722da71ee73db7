"""Tests for the lattice against exhaustive segmentation, and for the word baseline against reference counts."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_texts,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.language_model import LanguageModel, vocabulary_weights
from tillroll.llm.lattice import Lattice, PieceTrie
from tillroll.llm.piece_coding import PieceModel, read_model


def segmentations(data: bytes, pieces):
    if not data:
        yield []
    for end in range(1, len(data) + 1):
        if data[:end] in pieces:
            yield from (
                [data[:end], *rest] for rest in segmentations(data[end:], pieces)
            )


def test_likelihoods_and_expected_counts_sum_over_all_segmentations():
    weights = {
        b" ": 0.1,
        b"a": 0.2,
        b"b": 0.15,
        b" a": 0.1,
        b"ab": 0.2,
        b"bab": 0.05,
        b"aa": 0.2,
    }
    counts = {b"abab": 3, b"a": 1, b"baaabab": 2}
    lattice = Lattice(PieceTrie(list(weights)), pa.array(list(counts)))
    log_weights = np.log(list(weights.values()))

    likelihoods = []
    expected_counts = dict.fromkeys(weights, 0.0)
    for word, count in counts.items():
        paths = [
            (path, math.prod(map(weights.get, path)))
            for path in segmentations(b" " + word, weights)
        ]
        likelihoods.append(sum(probability for _, probability in paths))
        for path, probability in paths:
            for piece in path:
                expected_counts[piece] += count * probability / likelihoods[-1]

    assert np.exp(lattice.log_likelihoods(log_weights)) == pytest.approx(likelihoods)
    assert lattice.expected_counts(log_weights, list(counts.values())) == pytest.approx(
        list(expected_counts.values())
    )


def test_untrained_model_scores_with_vocabulary_weights_only(spark):
    weights = {
        piece: weight * 0.999
        for piece, weight in vocabulary_weights(PieceModel(read_model())).items()
    }

    def marginal_likelihood(word):
        return sum(
            math.prod(map(weights.get, path))
            for path in segmentations(f" {word}".encode(), weights)
        )

    model = LanguageModel.fit(documents(spark, []))
    scored = model.score(documents(spark, enumerate(EDGE_CASE_TEXTS))).select(
        "doc_id", "n_known", "score"
    )

    expected_scores = [
        sum(
            math.log10(marginal_likelihood(word))
            for word in split_words(text, lower=True)
        )
        - 3
        for text in EDGE_CASE_TEXTS
    ]
    assert_same_rows(
        scored, [(doc_id, 0, score) for doc_id, score in enumerate(expected_scores)]
    )
    assert collect_rows(model.score(documents(spark, []))) == []


def test_word_baseline_matches_reference_for_broadcast_and_joined_words(spark):
    texts = [*sample_texts(120), *EDGE_CASE_TEXTS, random_text(1, 40_000), "x" * 3000]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[5]), *enumerate(texts)]
    counts = Counter(
        token for text in texts[::2] for token in [*split_words(text, lower=True), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    model = LanguageModel.fit(documents(spark, enumerate(texts[::2])))

    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in [*split_words(text, lower=True), None]]
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                sum(math.log10((freq + 0.5) / smoothed_total) for freq in freqs),
            )
        )
    assert model.n_tokens == counts.total()
    assert_same_rows(
        model.score(documents(spark, rows), common_words=300).drop("score"), expected
    )


def test_training_increases_held_out_likelihood(spark):
    texts = sample_texts(300)
    train_df = documents(spark, enumerate(texts[:250]))
    held_out_df = documents(spark, enumerate(texts[250:]))

    untrained, trained = (
        LanguageModel.fit(train_df, passes=passes) for passes in (0, 1)
    )

    assert np.exp(trained.log_weights).sum() + math.exp(
        trained.log_end
    ) == pytest.approx(1)
    untrained_score, trained_score = (
        sum(row[-1] for row in collect_rows(model.score(held_out_df)))
        for model in (untrained, trained)
    )
    assert trained_score > untrained_score
