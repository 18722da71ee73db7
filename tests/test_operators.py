"""Validate the generic operators against brute-force results on random data with a skewed key."""

import random
from collections import Counter
from itertools import accumulate, combinations, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tests.support.compare import assert_same_rows
from tillroll.operators.asof import asof_join, join_previous_row
from tillroll.operators.gaps import find_sequence_gaps
from tillroll.operators.least_squares import (
    Moments,
    compute_group_moments,
    compute_moments,
)
from tillroll.operators.pairs import find_frequent_pairs
from tillroll.operators.ranking import rank_top_and_bottom_n
from tillroll.operators.running import with_running_totals
from tillroll.runtime import create_small_dataframe

KEYS = ["hot", "hot", "hot", "a", "b", "c"]


@pytest.fixture
def draw():
    return random.Random(7)


def test_top_and_bottom_n_sort_nulls_last_and_use_same_tiebreaker(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1.0), ("b", 1.0), ("c", None), ("d", 5.0)],
        "name string, n double",
    )

    ranked_df = rank_top_and_bottom_n(df, [], "n", ["name"], places=3).orderBy(
        "side", "place"
    )

    assert [row.name for row in ranked_df.collect()] == ["a", "b", "d", "d", "a", "b"]


@pytest.mark.parametrize(
    "one_task_rows", [0, 1_000], ids=["by ranges", "in one window"]
)
def test_running_totals(spark, draw, one_task_rows):
    rows = [
        (draw.choice([*KEYS, None]), position, draw.randint(-5, 9))
        for position in range(300)
    ]
    expected = []
    for key in {row[0] for row in rows}:
        group_rows = [row for row in reversed(rows) if row[0] == key]
        running_totals = list(accumulate(row[2] for row in group_rows))
        expected += [
            (*row, running_total, running_totals[-1])
            for row, running_total in zip(group_rows, running_totals)
        ]

    df = create_small_dataframe(spark, rows, "key string, position int, n int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        result = with_running_totals(
            df, ["key"], [desc("position")], {"n": col("n")}, one_task_rows
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")

    assert_same_rows(result, expected)


def test_finds_sequence_gaps_within_and_across_blocks(spark, draw):
    boundaries = [-(2**63) + 3, -(2**41), 0, 2**18, 3 * 2**18, 2**41, 2**63 - 4]
    rows = [
        (draw.choice(KEYS), draw.choice(boundaries) + draw.randint(-3, 3), row_id)
        for row_id in range(150)
    ]
    expected = []
    for key in set(KEYS):
        first_row_ids = {
            number: row_id
            for row_key, number, row_id in reversed(rows)
            if row_key == key
        }
        adjacent_pairs = pairwise(sorted(first_row_ids))
        expected += [
            (key, low, first_row_ids[low], high, first_row_ids[high])
            for low, high in adjacent_pairs
            if high - low > 1
        ]

    df = create_small_dataframe(
        spark, [*rows, ("a", None, -1)], "key string, number bigint, witness int"
    )

    assert_same_rows(find_sequence_gaps(df, ["key"], "number", "witness"), expected)


def test_asof_join_matches_latest_event_within_horizon(spark, draw):
    events = [
        (draw.choice(KEYS), draw.randint(-100, 100), event_id) for event_id in range(80)
    ]
    left_rows = [
        (draw.choice([*KEYS, "unknown"]), draw.randint(-110, 110)) for _ in range(300)
    ]
    expected = []
    for key, time in left_rows:
        candidates = [
            (event_time, event_id)
            for event_key, event_time, event_id in events
            if event_key == key and time - 10 <= event_time <= time
        ]
        expected.append((key, time, *max(candidates, default=(None, None))))

    joined_df = asof_join(
        create_small_dataframe(spark, left_rows, "key string, at bigint"),
        create_small_dataframe(spark, events, "key string, at bigint, event_id int"),
        ["key"],
        "at",
        "event_id",
        horizon=10,
    )

    assert_same_rows(joined_df.select("key", "at", "match.time", "match.id"), expected)


def test_joins_previous_row_within_horizon(spark, draw):
    rows = [
        (draw.choice(KEYS), draw.randint(-150, 150), row_id) for row_id in range(200)
    ]
    adjacent_pairs = pairwise(sorted(rows))
    expected = [
        (*row, previous[2])
        for previous, row in adjacent_pairs
        if previous[0] == row[0] and row[1] - previous[1] <= 10
    ]

    joined_df = join_previous_row(
        create_small_dataframe(spark, rows, "key string, at bigint, id int"),
        ["key"],
        "at",
        "id",
        horizon=10,
    )

    assert_same_rows(joined_df.select("key", "at", "id", "previous.id"), expected)


@pytest.mark.parametrize(
    "layout",
    [
        {},
        {"small_basket": 3, "tile_side": 4},
        {"small_basket": 3, "tile_side": 4, "giant_basket": 10},
    ],
    ids=["in place", "tiles", "tiles and giants"],
)
def test_frequent_pairs_are_independent_of_tiling_strategy(spark, draw, layout):
    baskets = [
        sorted(draw.sample(range(40), draw.choice([1, 2, 2, 3, 3, 5, 8])))
        for _ in range(120)
    ]
    baskets += [sorted(draw.sample(range(40), 20)) for _ in range(5)]
    baskets += 6 * [list(range(30, 55))]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, n, item_counts[a], item_counts[b])
        for (a, b), n in pair_counts.items()
        if n >= 4
    ]

    df = create_small_dataframe(
        spark, list(enumerate(baskets)), "basket_id bigint, items array<int>"
    )

    assert_same_rows(find_frequent_pairs(df, 4, **layout), expected)


def test_fit_from_merged_moments_matches_numpy_with_large_feature_offset(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(200, 2)) + [1e6, 0]
    label = features @ [2, -3] + rng.normal(size=200)
    rows = [
        (position % 3, *values)
        for position, values in enumerate(np.column_stack([features, label]).tolist())
    ]
    df = create_small_dataframe(spark, rows, "part int, x double, z double, y double")

    first, second, third = (
        Moments.from_row("xzy", row)
        for row in compute_group_moments(df, ["part"], "xzy").collect()
    )
    fit = (first + second + third).fit(["x", "z"], "y")

    weights = np.linalg.lstsq(features - features.mean(axis=0), label - label.mean())[0]
    assert fit.is_unique
    assert list(fit.weights.values()) == pytest.approx(weights, rel=1e-7)


def test_collinear_or_constant_features_give_non_unique_solution(spark):
    df = create_small_dataframe(
        spark,
        [(x, 2 * x, 0.1, 1 + 5 * x) for x in range(6)],
        "x int, twice int, fixed double, y int",
    )
    moments = compute_moments(df, df.columns)

    for features in (["x", "twice"], ["x", "fixed"]):
        fit = moments.fit(features, "y")
        assert not fit.is_unique
        assert df.agg(F.max(F.abs(fit.prediction() - col("y")))).first()[0] < 1e-9
