"""Tests for the toxicity classifier on held-out labels. The toxic texts are synthetic."""

import random

from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, sample_dir
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.frames import read_table
from tillroll.llm.queries import toxicity_scores
from tillroll.llm.toxicity import TrainingConfig, drop_toxic, fit_toxicity_model
from tillroll.runtime import create_small_dataframe

LABELS_SCHEMA = "doc_id long, toxic int"


def test_held_out_recall_and_precision_on_sample_data(spark):
    scores = toxicity_scores(spark, sample_dir())
    labeled_rows = collect_rows(
        scores.filter("held_out").join(
            read_table(spark, sample_dir(), "labels"), "doc_id"
        )
    )

    true_positives = sum(
        predicted and toxic for _, _, _, predicted, _, toxic in labeled_rows
    )
    assert true_positives >= 0.8 * sum(row[5] for row in labeled_rows)
    assert true_positives >= 0.9 * sum(row[3] for row in labeled_rows)


def test_learns_word_interactions_that_a_linear_model_cannot(spark):
    phrase_labels = {
        "filthy martians": 1,
        "filthy dishes": 0,
        "cheap martians": 0,
        "cheap dishes": 0,
        "cheap venusians": 1,
    }
    phrase_labels["filthy venusians"] = 0
    phrases = random.Random(0).choices(list(phrase_labels), k=900)
    docs = documents(
        spark,
        (
            (doc_id, f"{random_text(doc_id, 12)} {phrase}")
            for doc_id, phrase in enumerate(phrases)
        ),
    )
    labels = create_small_dataframe(
        spark,
        [
            (doc_id, phrase_labels[phrase])
            for doc_id, phrase in enumerate(phrases[:700])
        ],
        LABELS_SCHEMA,
    )

    def compute_accuracy(factors):
        model = fit_toxicity_model(
            docs, labels, TrainingConfig(max_documents=600, factors=factors)
        )
        scores = collect_rows(
            docs.filter("doc_id >= 700").select("doc_id", model.score("text"))
        )
        return sum(
            (score >= 0.7) == phrase_labels[phrases[doc_id]] for doc_id, score in scores
        ) / len(scores)

    assert compute_accuracy(factors=8) >= 0.98
    assert compute_accuracy(factors=0) <= 0.9


def test_learns_interaction_with_word_that_is_neither_frequent_nor_predictive_alone(
    spark,
):
    # Texts about each fictional group are toxic half the time, and 600 other words have a higher document frequency.
    phrase_labels = {"vile orcs": 1, "vile elfs": 0, "dumb orcs": 0, "dumb elfs": 1}
    filler = " ".join(f"w{i}" for i in range(600))
    phrases = list(phrase_labels) * 60
    rows = [
        (doc_id, filler + f" {phrase}" * 200) for doc_id, phrase in enumerate(phrases)
    ]
    labels = create_small_dataframe(
        spark,
        [
            (doc_id, phrase_labels[phrase])
            for doc_id, phrase in enumerate(phrases[:200])
        ],
        LABELS_SCHEMA,
    )

    model = fit_toxicity_model(documents(spark, rows), labels)

    non_toxic_ids = [
        (doc_id,) for doc_id in range(200, 240) if not phrase_labels[phrases[doc_id]]
    ]
    assert_same_rows(
        drop_toxic(documents(spark, rows[200:]), model).select("doc_id"), non_toxic_ids
    )


def test_distinguishes_unseen_toxic_variant_from_benign_word_with_same_prefix(spark):
    stems = ["blocked", "blockhead"]
    rows = [
        (doc_id, random_text(doc_id, 30) + f" {stems[doc_id % 2]}{doc_id}" * 2)
        for doc_id in range(240)
    ]
    labels = create_small_dataframe(
        spark, [(doc_id, doc_id % 2) for doc_id in range(200)], LABELS_SCHEMA
    )

    model = fit_toxicity_model(documents(spark, rows), labels)

    assert_same_rows(
        drop_toxic(documents(spark, rows[200:]), model), documents(spark, rows[200::2])
    )


def test_handles_edge_case_rows_and_labels_and_toxicity_at_end_of_long_text(spark):
    rows = [
        (doc_id, random_text(doc_id, 30) + " you nitwit nitwit" * (doc_id % 2))
        for doc_id in range(100)
    ]
    labels = [
        *((doc_id, doc_id % 2) for doc_id in range(100)),
        (1, 0),
        (2, None),
        (None, 1),
        (999, 1),
        (100, 0),
    ]
    training_docs = documents(spark, [*rows, *rows[:3], (100, None), (None, "no id")])
    non_toxic_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "fine"), (3, "x")]

    model = fit_toxicity_model(
        training_docs, create_small_dataframe(spark, labels, LABELS_SCHEMA)
    )

    docs = documents(
        spark, [*non_toxic_rows, (50, "word " * 300_000 + "NITWIT! " * 9000)]
    )
    assert_same_rows(drop_toxic(docs, model), documents(spark, non_toxic_rows))
    assert collect_rows(drop_toxic(documents(spark, []), model)) == []


def test_scores_are_neutral_without_labels(spark):
    docs = documents(spark, enumerate(EDGE_CASE_TEXTS))

    model = fit_toxicity_model(docs, create_small_dataframe(spark, [], LABELS_SCHEMA))

    assert_same_rows(docs.select(model.score("text")), [(0.5,)] * len(EDGE_CASE_TEXTS))
