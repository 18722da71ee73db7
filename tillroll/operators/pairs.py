"""Exact co-occurrence counts of frequent item pairs, for baskets of any size.

A basket of k items contains k(k-1)/2 pairs, so the strategy depends on basket size:

* small baskets are exploded into pairs without a shuffle, at a bounded cost per item, and partially aggregated;
* larger baskets are deduplicated with a count, pruned of infrequent items and split into tiles of bounded size
  that are distributed across the cluster;
* the largest baskets generate no pairs. There are fewer of them than the minimum support, so every frequent pair
  also occurs in another basket, and a membership lookup is enough to complete its count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    when,
    xxhash64,
)

from tillroll.runtime import materialize

SMALL_BASKET_SIZE = 32
TILE_SIDE = 128
LARGE_BASKET_SIZE = 1_000


def find_frequent_pairs(
    baskets: DataFrame,
    min_support: int,
    small_basket: int = SMALL_BASKET_SIZE,
    tile_side: int = TILE_SIDE,
    giant_basket: int = LARGE_BASKET_SIZE,
) -> DataFrame:
    """Return pairs `item_a` < `item_b` that occur in at least `min_support` baskets, with `n_both`, `n_a` and `n_b`.

    `baskets` should be materialized, with a unique `basket_id` and a sorted array of distinct `items`.
    The three size parameters only tune execution and never change the result.
    """
    largest_ids = _get_largest_basket_ids(
        baskets, wider_than=giant_basket, at_most=min(min_support - 1, 63)
    )
    basket_bitmask = lit(0).cast("bigint")
    for position, basket_id in enumerate(largest_ids):
        basket_bitmask = when(col("basket_id") == basket_id, 1 << position).otherwise(
            basket_bitmask
        )
    baskets = baskets.withColumn("giant_bit", basket_bitmask)

    frequent_items = materialize(
        baskets.select("giant_bit", explode("items").alias("item"))
        .groupBy("item")
        .agg(count("*").alias("n"), bit_or("giant_bit").alias("giants"))
        .filter(col("n") >= min_support)
    )
    regular_baskets = baskets.filter(col("giant_bit") == 0)
    is_small = size("items") <= small_basket
    counts = (
        _explode_pairs(regular_baskets.filter(is_small))
        .unionByName(
            _generate_tiled_pairs(
                regular_baskets.filter(~is_small), frequent_items, tile_side
            )
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("copies").alias("n_both"))
        .filter(col("n_both") >= min_support - len(largest_ids))
    )
    for side in ("a", "b"):
        counts = counts.join(
            frequent_items.toDF(f"item_{side}", f"n_{side}", f"giants_{side}"),
            f"item_{side}",
        )
    count_in_largest = bit_count(col("giants_a").bitwiseAND(col("giants_b")))
    return (
        counts.withColumn("n_both", col("n_both") + count_in_largest)
        .filter(col("n_both") >= min_support)
        .select("item_a", "item_b", "n_both", "n_a", "n_b")
    )


def _get_largest_basket_ids(baskets: DataFrame, wider_than: int, at_most: int) -> list:
    large_baskets = baskets.select("basket_id", size("items").alias("size")).filter(
        col("size") > wider_than
    )
    return [
        row.basket_id
        for row in large_baskets.orderBy(desc("size"), "basket_id").take(at_most)
    ]


def _explode_pairs(baskets: DataFrame) -> DataFrame:
    exploded = baskets.select("items", posexplode("items").alias("position", "item_a"))
    remaining_items = F.slice("items", col("position") + 2, size("items"))
    return exploded.select(
        "item_a", explode(remaining_items).alias("item_b"), lit(1).alias("copies")
    )


def _generate_tiled_pairs(
    baskets: DataFrame, frequent_items: DataFrame, tile_side: int
) -> DataFrame:
    """Generate pairs with a tiled self-join. Items are hashed into buckets, so each pair falls in exactly one tile."""
    basket_items = (
        baskets.groupBy("items")
        .agg(F.min("basket_id").alias("basket_id"), count("*").alias("copies"))
        .withColumn("bands", ceil(size("items") / tile_side))
        .select("basket_id", "copies", "bands", explode("items").alias("item"))
        .join(frequent_items, "item", "left_semi")
        .hint("rebalance")
    )
    bucket = pmod(xxhash64("item"), col("bands"))
    all_buckets = explode(sequence(lit(0), col("bands") - 1))
    item = col("item")
    left = basket_items.select(
        "basket_id",
        item.alias("item_a"),
        bucket.alias("x"),
        all_buckets.alias("y"),
        "copies",
    )
    right = basket_items.select(
        "basket_id", item.alias("item_b"), all_buckets.alias("x"), bucket.alias("y")
    )
    return (
        left.hint("merge")
        .join(right, ["basket_id", "x", "y"])
        .filter(col("item_a") < col("item_b"))
        .select("item_a", "item_b", "copies")
    )
