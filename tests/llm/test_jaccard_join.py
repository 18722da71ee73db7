"""Tests for the prefix-tree Jaccard join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    sample_texts,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm.components import connected_components
from tillroll.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tillroll.runtime import create_small_dataframe


def brute_force_components(rows, shingle_size=5, threshold=Fraction(3, 4)):
    shingles = {}
    for doc_id, text in rows:
        words = split_words(text, lower=True)
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    components, degrees = {doc_id: doc_id for doc_id in shingles}, dict.fromkeys(
        shingles, 0
    )
    for left, right in combinations(shingles, 2):
        overlap = len(shingles[left] & shingles[right])
        if overlap and overlap >= threshold * (
            len(shingles[left]) + len(shingles[right]) - overlap
        ):
            degrees[left] += 1
            degrees[right] += 1
            min_root, max_root = sorted((components[left], components[right]))
            if min_root < max_root:
                components = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in components.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), components[doc_id], degrees[doc_id])
        for doc_id in shingles
    ]


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = rng.choice(["", "the", "of the", f"w{seed}"])
    return " ".join(words)


@pytest.mark.parametrize("count_links", [True, False])
def test_clusters_chains_and_edge_cases_match_brute_force_with_small_blocks(
    spark, count_links
):
    chain_words = random_text(1, 400).split()
    long_text = random_text(2, 30_000)
    texts = [
        *(mutate_text(random_text(3, 120), seed, seed % 6) for seed in range(150)),
        *(" ".join(chain_words[i : i + 80]) for i in range(0, 300, 9)),
        *(
            f"{random_text(seed, 5 + seed % 20)} {random_text(4, 60)}"
            for seed in range(10, 50)
        ),
        *(long_text, mutate_text(long_text, 0, 300)),
        *sample_texts(150),
        *EDGE_CASE_TEXTS * 2,
    ]
    random.Random(0).shuffle(texts)
    rows = [(i * 2**33 - 5, text) for i, text in enumerate(texts)]

    result = jaccard_components(
        documents(spark, rows), count_links=count_links, block_load=4000, hot_holders=20
    )

    assert_same_rows(
        result, [row[: 3 + count_links] for row in brute_force_components(rows)]
    )


def test_dense_overlaps_match_brute_force_with_custom_threshold(spark):
    rng = random.Random(1)
    rows = [
        (doc_id, " ".join(rng.sample("abcdefghijklmnop", rng.randint(1, 9))))
        for doc_id in range(300)
    ]

    result = jaccard_components(documents(spark, rows), words=1, threshold=2 / 3)

    assert_same_rows(result, brute_force_components(rows, 1, Fraction(2, 3)))


def test_threshold_is_inclusive_and_null_or_duplicate_ids_are_allowed(spark):
    seven_words, eight_words, ten_words = (
        " ".join("abcdefghij"[:count]) for count in (7, 8, 10)
    )
    docs = documents(
        spark,
        [
            (1, seven_words),
            (2, eight_words),
            (2, eight_words),
            (2, "a"),
            (3, ten_words),
            (None, seven_words),
            (4, None),
        ],
    )

    expected = [
        (1, 3, 1, 1),
        (2, 4, 1, 1),
        (3, 6, 3, 0),
        (None, 3, None, 0),
        (4, 0, 4, 0),
    ]
    assert_same_rows(jaccard_components(docs), expected)
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id IS DISTINCT FROM 2")
    )


def test_accepts_empty_input_and_rejects_invalid_threshold(spark):
    assert collect_rows(jaccard_components(documents(spark, []))) == []
    with pytest.raises(ValueError):
        jaccard_components(documents(spark, []), threshold=0)


def test_connected_components_merges_transitively_linked_nodes(spark):
    edges = create_small_dataframe(
        spark,
        [(9, 1), (9, 2), (8, 2), (8, 3), (8, 3), (7, 5)],
        "node long, parent long",
    )

    assert_same_rows(
        connected_components(edges), [(2, 1), (3, 1), (8, 1), (9, 1), (7, 5)]
    )
