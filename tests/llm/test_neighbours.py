"""Tests for nearest-neighbour vector search against a brute-force reference."""

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sample_dir, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows
from tillroll.llm import neighbours
from tillroll.llm.neighbours import VectorIndex, adaptive_scan, filter_valid_vectors
from tillroll.runtime import create_small_dataframe


def make_vectors_df(spark, rows):
    df = create_small_dataframe(
        spark, list(rows), "vec_id long, embedding array<float>"
    )
    return filter_valid_vectors(with_conflicting_columns(df.coalesce(2)))


@pytest.mark.parametrize("broadcast_values", [0, 1 << 21], ids=["shuffled", "in place"])
def test_recall_exact_scores_and_tie_breaking_with_many_duplicates(
    spark, monkeypatch, broadcast_values
):
    monkeypatch.setattr(neighbours, "_BROADCAST_VALUES", broadcast_values)
    for name, limit in {
        "_SEGMENT_VALUES": 64 * 40,
        "_LANE_SEGMENTS": 2,
        "_QUERY_BLOCK_VALUES": 64 * 60,
    }.items():
        monkeypatch.setattr(neighbours, name, limit)
    points = np.array(
        pq.read_table(f"{sample_dir()}/embeddings.parquet")["embedding"].to_pylist()
    )
    points = np.vstack([points, np.tile(points[0], (250, 1))])
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    queries = vectors.filter("vec_id % 5 = 0")
    expected = []
    for query_id in range(0, len(points), 5):
        distances = np.linalg.norm(points - points[query_id], axis=1)
        nearest = [
            vec_id
            for vec_id in np.argsort(distances, kind="stable").tolist()
            if vec_id != query_id
        ][:10]
        expected += [
            (query_id, rank, vec_id, float(distances[vec_id]))
            for rank, vec_id in enumerate(nearest, 1)
        ]

    index = VectorIndex.build(vectors)
    actual = collect_rows(index.search(queries))

    assert index.probes < index.lists
    assert_same_rows(index.search_exactly(queries).drop("probe"), expected)
    assert len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) >= 0.9 * len(expected)
    assert all(
        score == pytest.approx(math.dist(points[query_id], points[vec_id]))
        for query_id, _, vec_id, score in actual
    )
    assert_same_rows(
        [row for row in actual if row[0] >= 500],
        [row for row in expected if row[0] >= 500],
    )


def test_maintains_recall_with_few_training_vectors_per_centroid(spark):
    points = np.random.default_rng(0).normal(size=(40_000, 16)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    nearest = np.argsort(-points[::200] @ points.T, axis=1)[:, 1:11]
    expected = {
        (200 * i, vec_id)
        for i, vec_ids in enumerate(nearest.tolist())
        for vec_id in vec_ids
    }

    index = VectorIndex.build(vectors, sample_size=1600)
    actual = collect_rows(index.search(vectors.filter("vec_id % 200 = 0")))

    assert index.probes < index.lists
    assert len({(row[0], row[2]) for row in actual} & expected) >= 0.9 * len(expected)


def test_broadcast_search_avoids_index_shuffle_and_matches_shuffle_search(
    spark, monkeypatch, capsys
):
    vectors = make_vectors_df(
        spark, enumerate(np.random.default_rng(0).normal(size=(400, 20)).tolist())
    )
    index = VectorIndex.build(vectors)
    queries = vectors.filter("vec_id % 20 = 0")

    broadcast_result = index.search(queries)
    monkeypatch.setattr(neighbours, "_BROADCAST_VALUES", 0)

    broadcast_result.explain()
    assert "Exchange" not in capsys.readouterr().out.split("MapInArrow")[1]
    assert_same_rows(broadcast_result, index.search(queries))


def test_adaptive_scan_prunes_candidate_before_partial_distance_exceeds_radius():
    candidates = np.zeros((3, 64))
    candidates[0, :16], candidates[1], candidates[2, -16:] = 0.24, 0.12, 0.3

    squared_distances = adaptive_scan(
        np.zeros((1, 64)), np.hsplit(candidates, 4), np.ones(1), confidence=2.1
    )

    assert squared_distances[0] == pytest.approx([math.inf, 64 * 0.12**2, math.inf])


def test_ignores_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 1.0, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (3, [1.0, -3.0]),
        (None, [1.0, 0.1]),
    ]
    vectors = make_vectors_df(spark, [*rows, *enumerate(invalid_vectors, 10)])

    result = VectorIndex.build(vectors).search(vectors.filter("vec_id NOT IN (2, 3)"))

    assert_same_rows(result, [(1, 1, 2, 3.0), (1, 2, 3, 3.0)])


def test_empty_input_returns_no_rows(spark):
    vectors = make_vectors_df(spark, [])

    assert collect_rows(VectorIndex.build(vectors).search(vectors)) == []
